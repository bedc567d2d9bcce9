"""Token-id shard files in patched frame-of-reference blocks.

``write_shards`` encodes documents in ascending id order into one binary file
per partition; ``read_shards`` gives the ids back. A file is a row of sections
and a closing index:

* a section holds up to 256 blocks of 512 ids. Of each block it stores the
  minimum, the bit width that a percentile of the ids above the minimum needs,
  the ids at that width, and the few wider ones as exceptions (place and high
  bits). Block starts are stored too, so one block can be read alone;
* the closing index names each section's place and each document's id and length.

Null texts count as empty: such a document holds only the end id. Rows without
a document id come first; rows with the same id are ordered by their text, and repeated
rows are stored each time.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rillet.llm.tokens import encoder
from rillet.session import work_dir

BLOCK, SECTION = 512, 512 * 256
MAGIC = b"PFORIDS1"
SHARDS = "shard int, path string, n_docs long, n_ids long"


def _pack(rows: np.ndarray, width: int) -> np.ndarray:
    """Blocks (one per row) of values below 2**width as packed 64-bit words."""
    lanes = np.ascontiguousarray(rows.reshape(-1, 64).T, dtype=np.uint64)
    words = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - bit)
    return words.T.reshape(len(rows), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(words.reshape(-1, width).T)
    out = np.empty((64, lanes.shape[1]), dtype=np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[i] = lanes[word] >> np.uint64(bit)
        if bit + width > 64:
            out[i] |= lanes[word + 1] << np.uint64(64 - bit)
    return (out & np.uint64((1 << width) - 1)).T.reshape(-1, BLOCK)


def pack_section(ids: np.ndarray, percentile: float = 95) -> bytes:
    """Up to ``SECTION`` ids as one section; the last block is filled up with its last id."""
    n = len(ids)
    blocks = np.concatenate([ids, np.repeat(ids[-1:], -n % BLOCK)]).reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    common = np.partition(above, round(percentile / 100 * (BLOCK - 1)), axis=1)[:, round(percentile / 100 * (BLOCK - 1))]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    high = above >> widths[:, None].astype(np.uint32)
    block, place = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 64))])
    packed = np.zeros(starts[-1], dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        at = starts[rows][:, None] + np.arange(width * BLOCK // 64)
        packed[at] = _pack(above[rows] & np.uint32((1 << width) - 1), width)
    return b"".join([struct.pack("<III", n, len(blocks), len(block)), low.astype("<u4").tobytes(), widths.tobytes(),
                     starts.astype("<u4").tobytes(), np.bincount(block, minlength=len(blocks)).astype("<u2").tobytes(),
                     place.astype("<u2").tobytes(), high[block, place].astype("<u4").tobytes(),
                     packed.astype("<u8").tobytes()])


def unpack_section(data: bytes) -> np.ndarray:
    n, n_blocks, n_exceptions = struct.unpack_from("<III", data)
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, dtype=kind, count=count, offset=at)
        at += out.nbytes
        return out

    low, widths, starts = take("<u4", n_blocks), take("u1", n_blocks), take("<u4", n_blocks + 1)
    per_block, place, high = take("<u2", n_blocks), take("<u2", n_exceptions), take("<u4", n_exceptions)
    packed = take("<u8", int(starts[-1]))
    ids = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        ids[rows] = _unpack(packed[starts[rows][:, None].astype(np.int64) + np.arange(width * BLOCK // 64)], width)
    block = np.repeat(np.arange(n_blocks), per_block)
    ids[block, place] |= high << widths[block].astype(np.uint32)
    return (ids + low[:, None]).reshape(-1)[:n]


def write_file(out: io.RawIOBase, documents: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write documents as one shard file; the numbers of documents and ids in it."""
    out.write(MAGIC)
    at, waiting, held, sections, keys, lengths = len(MAGIC), [], 0, [], [], []

    def flush(least: int) -> None:
        nonlocal at, waiting, held
        ids = np.concatenate(waiting) if waiting else np.empty(0, np.uint32)
        while len(ids) >= least:
            data = pack_section(ids[:SECTION])
            out.write(data)
            sections.append((at, len(data)))
            at, ids = at + len(data), ids[SECTION:]
        waiting, held = [ids], len(ids)

    for key, ids in documents:
        keys.append(key)
        lengths.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        if held >= SECTION:
            flush(SECTION)
    flush(1)
    index = [np.array(sections, dtype="<i8"), np.array([k is None for k in keys], dtype="u1"),
             np.array([k or 0 for k in keys], dtype="<i8"), np.array(lengths, dtype="<i8")]
    for part in index:
        out.write(part.tobytes())
    out.write(struct.pack("<qqq", at, len(sections), len(keys)))
    return len(keys), sum(lengths)


def read_file(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a shard file (seekable) in their order, section by section."""
    size = file.seek(0, io.SEEK_END)
    file.seek(size - 24)
    at, n_sections, n_docs = struct.unpack("<qqq", file.read(24))
    file.seek(at)
    sections = np.frombuffer(file.read(16 * n_sections), dtype="<i8").reshape(-1, 2).tolist()
    missing = np.frombuffer(file.read(n_docs), dtype="u1").tolist()
    keys, lengths = np.frombuffer(file.read(16 * n_docs), dtype="<i8").reshape(2, -1).tolist()
    parts, held = [np.empty(0, np.uint32)], 0
    places = iter(sections)
    for null, key, length in zip(missing, keys, lengths):
        while held < length:
            start, n = next(places)
            file.seek(start)
            parts.append(unpack_section(file.read(n)))
            held += len(parts[-1])
        ids = np.concatenate(parts) if len(parts) > 1 else parts[0]
        yield None if null else key, ids[:length]
        parts, held = [ids[length:]], held - length


def write_shards(docs: DataFrame, tokenizer_json: str, *, end_id: int, out_dir: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as shard files; one row per shard, in the order of document ids.

    ``out_dir`` must be shared by all machines (default: a new folder under the
    session's checkpoint folder). A task writes under a name of its own and
    renames the whole file, so a repeated task leaves no partial shard.
    """
    spark = docs.sparkSession
    base = out_dir or work_dir(spark, "token-ids")
    ordered = (docs.select(docs[id_col].cast("long").alias("k"), docs[text_col].alias("t"))
               .repartitionByRange("k").sortWithinPartitions("k", "t"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard = encoder(tokenizer_json), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=np.uint32)
        store, folder = pafs.FileSystem.from_uri(base)
        store.create_dir(folder, recursive=True)
        own, path = f"{folder}/.{uuid.uuid4().hex}", f"{folder}/shard-{shard:06d}.ids"
        rows = ((None if pd.isna(k) else int(k), np.concatenate([encode.ids(t), end]))
                for pdf in batches for k, t in zip(pdf["k"], pdf["t"]))
        with store.open_output_stream(own) as out:
            n_docs, n_ids = write_file(out, rows)
        store.move(own, path)
        yield pd.DataFrame({"shard": [shard], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    # One row per file reaches the driver: their places and sizes, no ids.
    shards = sorted(ordered.mapInPandas(write, SHARDS).collect())
    rows, before = [], 0
    for s in shards:
        if s.n_docs:
            rows.append((s.shard, base, s.path, s.n_docs, s.n_ids, before))
        before += s.n_ids
    return spark.createDataFrame(rows, "shard int, base string, path string, n_docs long, n_ids long, start long")


def read_shards(shards: DataFrame) -> DataFrame:
    """Read shard files: per document its place, length and checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                store, _ = pafs.FileSystem.from_uri(row.base)
                with store.open_input_file(row.path) as file:
                    out, at = [], row.start
                    for key, ids in read_file(file):
                        out.append((key, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), row.shard))
                        at += len(ids)
                        if len(out) == 10_000:
                            yield _table(out)
                            out = []
                    yield _table(out)

    def _table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32", "shard"])
        return out.assign(doc_id=pd.array([r[0] for r in rows], dtype="Int64"))

    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, shard int")
