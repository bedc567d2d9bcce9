"""Packing documents into training sequences of several lengths.

Each document is cut once: whole windows of the longest tier go out as they
are, and its rest is routed to the shortest tier that holds it. Each tier packs
its rests into windows; a window of a long tier that is not full takes rests of
shorter tiers, and cuts the last of them so that the window ends full. What is
left at the end of a block goes out as windows of shorter tiers. Only the very
last piece of a block can need padding.

A block is the documents that one task has read until they hold ``block_ids``
ids: a task's memory is bounded, nothing is shuffled, and one long document only
makes more whole windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rillet.llm.tokens import encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, tier int, step_group long")


def plan_windows(lengths: list[int], tiers: tuple[int, ...]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (tier, [(document, start, length)...]) that hold every id once.

    ``tiers`` are window lengths, longest first, each a power of two.
    """
    longest, windows = tiers[0], []
    rests: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}
    for doc, n in enumerate(lengths):
        whole = n // longest * longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if n > whole:
            rests[min(t for t in tiers if t >= n - whole)].append((doc, whole, n - whole))
    for pieces in rests.values():
        pieces.sort(key=lambda p: p[2])
    for k, tier in enumerate(tiers):
        fillers = [rests[t] for t in tiers[k:]]
        while rests[tier]:
            window, room = [], tier
            while room and any(fillers):
                # The longest rest that fits, from the longest tier that has one; else cut one.
                fit = next((f for f in fillers if f and f[0][2] <= room), None)
                if fit is None:
                    doc, start, n = next(f for f in reversed(fillers) if f).pop()
                    window.append((doc, start, room))
                    piece = (doc, start + room, n - room)
                    _put(rests[min(t for t in tiers if t >= piece[2])], piece)
                    room = 0
                else:
                    at = _last_fit(fit, room)
                    window.append(fit.pop(at))
                    room -= window[-1][2]
            if room:
                windows += _split(window, tiers)
            else:
                windows.append((tier, window))
    return windows


def _last_fit(pieces: list[tuple[int, int, int]], room: int) -> int:
    low, high = 0, len(pieces)
    while low < high:
        mid = (low + high) // 2
        low, high = (mid + 1, high) if pieces[mid][2] <= room else (low, mid)
    return low - 1


def _put(pieces: list[tuple[int, int, int]], piece: tuple[int, int, int]) -> None:
    pieces.insert(_last_fit(pieces, piece[2]) + 1, piece)


def _split(window: list[tuple[int, int, int]], tiers: tuple[int, ...]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """A window that can't be filled, as full windows of shorter tiers and one last piece."""
    out, waiting = [], window[::-1]
    while waiting:
        held = sum(p[2] for p in waiting)
        tier = next((t for t in tiers if t <= held), tiers[-1])
        part, room = [], tier
        while waiting and room:
            doc, start, n = waiting.pop()
            part.append((doc, start, min(n, room)))
            if n > room:
                waiting.append((doc, start + room, n - room))
            room -= min(n, room)
        out.append((tier, part))
    return out


def pack(docs: DataFrame, tokenizer_json: str, *, end_id: int,
         tiers: tuple[int, ...] = (1024, 512, 256, 128, 64), step_ids: int = 8192,
         block_ids: int = 1 << 20, with_ids: bool = False, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its ids, its sequence and its place there.

    Every id of every document (its text's, then ``end_id``) lies in one piece.
    A sequence holds at most ``tiers[0]`` ids. Sequences of one tier are dealt to
    step groups that hold ``step_ids`` ids each, so all training steps cost the
    same. Null texts count as empty; repeated rows are packed each time. ``with_ids``
    adds the ids themselves, as little-endian unsigned 32-bit integers.
    """
    if any(t & (t - 1) for t in tiers) or sorted(tiers, reverse=True) != list(tiers):
        raise ValueError("tiers must be powers of two, longest first")

    schema = PIECES + (", ids binary" if with_ids else "")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoder(tokenizer_json), TaskContext.get().partitionId() << 40
        end, sequence = np.array([end_id], dtype="<u4"), 0
        in_tier = dict.fromkeys(tiers, 0)
        keys, texts, held = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal keys, texts, held, sequence
            rows = []
            for tier, window in plan_windows([len(t) for t in texts], tiers):
                step = task + (in_tier[tier] * tier // step_ids << 8) + tiers.index(tier)
                in_tier[tier] += 1
                offset = 0
                for doc, start, n in window:
                    ids = texts[doc][start:start + n]
                    rows.append((keys[doc], start, n, zlib.crc32(ids.tobytes()), len(texts[doc]),
                                 task + sequence, offset, tier, step, *([ids.tobytes()] if with_ids else [])))
                    offset += n
                sequence += 1
            keys, texts, held = [], [], 0
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            return out.assign(doc_id=pd.array([r[0] for r in rows], dtype="Int64"))

        for pdf in batches:
            for key, text in zip(pdf["k"], pdf["t"]):
                ids = np.concatenate([encode.ids(text), end])
                keys.append(None if pd.isna(key) else int(key))
                texts.append(ids)
                held += len(ids)
                if held >= block_ids:
                    yield flush()
        if keys:
            yield flush()

    return docs.select(docs[id_col].cast("long").alias("k"), docs[text_col].alias("t")).mapInPandas(run, schema)
