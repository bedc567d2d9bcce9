"""Fill-in-the-middle rearrangement of whole texts, and its exact inverse.

A text is cut into prefix, middle and suffix, and rewritten so that a model that
reads from left to right learns to fill the gap: ``psm`` gives prefix, suffix,
middle and ``spm`` suffix, prefix, middle, each part behind its own mark. Texts
that are empty or hold a mark already, and a share of the others, stay ``plain``.

All texts of a batch are moved at once as one run of bytes. Each part moves by a
fixed number of bytes, so the changes of this number at the starts of the parts
are added up to the shift of every byte, and one scatter writes the output. The
inverse finds the marks and gathers the bytes by the same shifts.

Null texts count as empty. Cuts follow from the document id alone, so equal ids
are cut at the same draws and a repeated run gives the same output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

from rillet.llm.text import let

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # place of each part in the text
BLOCK = 1 << 20  # bytes whose shifts are held at once


def plan(key: Column, text: Column, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """Where to cut a text and how to arrange it: struct<n, low, high, form>, in code points.

    The draws are the first four 32-bit numbers of the SHA-256 of ``seed:key``.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)

    def build(s: Column) -> Column:
        draw = [F.conv(F.substring(s["digest"], 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
        a, b = draw[0] % (s["n"] + 1), draw[1] % (s["n"] + 1)
        form = (F.when(s["marked"] | (s["n"] == 0) | (draw[2] % 100 >= 100 - plain_percent), "plain")
                .when(draw[3] % 100 < spm_percent, "spm").otherwise("psm"))
        return F.struct(s["n"].alias("n"), F.least(a, b).alias("low"), F.greatest(a, b).alias("high"),
                        form.alias("form"))

    marked = text.contains(MARKS[0]) | text.contains(MARKS[1]) | text.contains(MARKS[2])
    return let(F.struct(F.char_length(text).cast("long").alias("n"), digest.alias("digest"), marked.alias("marked")),
               build)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an array as one run of bytes, with the place where each begins and the end."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), places


def _texts(data: np.ndarray, places: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def _byte_places(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Byte places of ascending character places, both counted over the whole run."""
    out, before, done = np.full(len(characters), len(data)), 0, 0
    for at in range(0, len(data), BLOCK):
        starts = np.flatnonzero((data[at:at + BLOCK] & 0xC0) != 0x80)
        upto = int(np.searchsorted(characters, before + len(starts)))
        out[done:upto] = at + starts[characters[done:upto] - before]
        before, done = before + len(starts), upto
    return out


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int):
    """(first byte, shifts of the bytes from there) by block, for parts that begin at ascending ``starts``."""
    change, carried, done = np.diff(shifts, prepend=0), 0, 0
    for at in range(0, size, BLOCK):
        upto = int(np.searchsorted(starts, min(at + BLOCK, size)))
        steps = np.zeros(min(BLOCK, size - at), np.int64)
        np.add.at(steps, starts[done:upto] - at, change[done:upto])
        steps[0] += carried
        shift = np.cumsum(steps)
        yield at, shift
        carried, done = shift[-1], upto


def _arrange(sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Output places of all parts, of all texts, and of the marks, from the sizes of the parts."""
    width = {m: len(m.encode()) for m in MARKS}
    extra = np.where(forms == "plain", 0, sum(width.values()))
    places = np.concatenate([[0], np.cumsum(sizes.sum(axis=1) + extra)])
    parts = places[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    marks = {m: [] for m in MARKS}
    for form, order in FORMS.items():
        rows = np.flatnonzero(forms == form)
        at = places[rows]
        for mark in order:
            marks[mark].append(at)
            parts[rows, PART[mark]] = at + width[mark]
            at = at + width[mark] + sizes[rows, PART[mark]]
    return parts, places, {m: np.concatenate(at) for m, at in marks.items()}


def scatter(texts: pa.Array, n: np.ndarray, low: np.ndarray, high: np.ndarray, forms: np.ndarray) -> pa.Array:
    """Rearranged texts, from their numbers of characters, two cuts and forms."""
    data, places = _bytes(texts)
    first = np.cumsum(n) - n
    cuts = _byte_places(data, np.stack([first + low, first + high], axis=1).reshape(-1)).reshape(-1, 2)
    # A cut behind a text's last character is where the next text begins.
    starts = np.stack([places[:-1], cuts[:, 0], cuts[:, 1]], axis=1)
    sizes = np.diff(np.concatenate([starts, places[1:, None]], axis=1), axis=1)
    parts, out_places, marks = _arrange(sizes, forms)
    out = np.empty(out_places[-1], np.uint8)
    for at, shift in _shifts(starts.reshape(-1), (parts - starts).reshape(-1), len(data)):
        out[np.arange(at, at + len(shift)) + shift] = data[at:at + len(shift)]
    for mark, where in marks.items():
        for i, byte in enumerate(mark.encode()):
            out[where + i] = byte
    return _texts(out, out_places)


def gather(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts, rebuilt from rearranged ones and their forms."""
    data, places = _bytes(outputs)
    raw, sizes = memoryview(data), np.zeros((len(forms), 3), np.int64)
    for row, (form, a, b) in enumerate(zip(forms, places[:-1].tolist(), places[1:].tolist())):
        if form == "plain":
            sizes[row, 0] = b - a
            continue
        text, order = bytes(raw[a:b]), FORMS[form]
        at = [text.index(m.encode()) for m in order] + [len(text)]
        for mark, start, end in zip(order, at, at[1:]):
            sizes[row, PART[mark]] = end - start - len(mark.encode())
    parts, _, _ = _arrange(sizes, forms)
    restored = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts = restored[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    out = np.empty(restored[-1], np.uint8)
    for at, shift in _shifts(starts.reshape(-1), (parts - starts).reshape(-1), len(out)):
        out[at:at + len(shift)] = data[np.arange(at, at + len(shift)) + shift]
    return _texts(out, restored)


@F.arrow_udf(StringType())
def _rearranged(texts: pa.Array, n: pa.Array, low: pa.Array, high: pa.Array, forms: pa.Array) -> pa.Array:
    return scatter(texts, *[x.to_numpy(zero_copy_only=False) for x in (n, low, high, forms)])


@F.arrow_udf(StringType())
def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    return gather(outputs, forms.to_numpy(zero_copy_only=False))


def rearrange(text: Column, cut: Column) -> Column:
    """The text in the form that its ``plan`` gives."""
    return _rearranged(text, cut["n"], cut["low"], cut["high"], cut["form"])


def restore(output: Column, form: Column) -> Column:
    """The exact text that ``rearrange`` was given; null texts come back empty."""
    return _restored(output, form)
