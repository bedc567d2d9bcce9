"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text into the cells of a filter and keeps the cells
that two or more rows hit. A text whose cells are not all among them is the only
one of its kind: it passes straight through. The second pass shuffles only the
remaining rows and settles them by their full digest, so a false alarm of the
filter costs a shuffled row and never a wrong result.

Equal texts are those that agree after removing spaces, tabs and line breaks.
Of equal texts the one with the most characters stays, then the smallest id.
Null texts count as empty, so they form one group with texts of only spaces.
Columns of the table with the names used here are replaced in reports only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.text import without_spaces

PROBES = 4
CHUNK = 1 << 16  # cells that are merged and stored together


def _cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """The ``PROBES`` cells of each 64-bit hash (double hashing)."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    with np.errstate(over="ignore"):
        return np.stack([(h + np.uint64(i) * step) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
                         for i in range(PROBES)], axis=1) & np.uint64(n_cells - 1)


def repeated_cells(hashes: DataFrame, n_cells: int) -> np.ndarray:
    """Bits of the filter cells that two or more rows of the column ``h`` hit.

    Each task sends the cells that its rows hit once and twice; the counts are
    merged by chunk on the executors. The driver gets ``n_cells`` / 8 bytes.
    """

    def hit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cells = np.sort(_cells(pdf["h"].to_numpy(), n_cells), axis=1)
            first = np.concatenate([np.ones((len(cells), 1), bool), cells[:, 1:] != cells[:, :-1]], axis=1)
            at, times = np.unique(cells[first], return_counts=True)
            chunk = (at // CHUNK).astype(np.int64)
            cut = np.flatnonzero(np.diff(chunk)) + 1
            yield pd.DataFrame({
                "chunk": chunk[np.concatenate([[0], cut])] if len(at) else [],
                "cells": [x.tobytes() for x in np.split((at % CHUNK).astype("<u2"), cut)] if len(at) else [],
                "twice": [x.tobytes() for x in np.split((times > 1).astype("u1"), cut)] if len(at) else []})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for pdf in batches:
            for chunk, cells, twice in zip(pdf["chunk"], pdf["cells"], pdf["twice"]):
                seen = counts.setdefault(chunk, np.zeros(CHUNK, np.uint8))
                at = np.frombuffer(cells, "<u2")
                seen[at] = np.minimum(seen[at] + 1 + np.frombuffer(twice, "u1"), 2)
        yield pd.DataFrame({"chunk": list(counts), "bits": [np.packbits(c > 1).tobytes() for c in counts.values()]})

    merged = (hashes.mapInPandas(hit, "chunk long, cells binary, twice binary")
              .repartition("chunk").mapInPandas(merge, "chunk long, bits binary"))
    bits = np.zeros((n_cells // CHUNK, CHUNK // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def maybe_repeated(docs: DataFrame, key: Column, max_filter_mb: int = 64) -> Column:
    """False for rows whose 64-bit ``key`` certainly occurs once in ``docs``.

    The filter has 16 cells per row, up to ``max_filter_mb`` (the most that is
    broadcast). Past that size it lets more single rows through to the shuffle;
    results stay the same.
    """
    spark = docs.sparkSession
    wanted = 1 << math.ceil(math.log2(max(CHUNK, 16 * docs.count())))
    n_cells = min(wanted, 1 << int(math.log2(max_filter_mb << 23)))
    bits = spark.sparkContext.broadcast(repeated_cells(docs.select(key.alias("h")), n_cells))

    @F.pandas_udf("boolean")
    def in_filter(h: pd.Series) -> pd.Series:
        cells = _cells(h.to_numpy(), n_cells)
        found = bits.value[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1
        return pd.Series(found.all(axis=1))

    return in_filter(key)


def _keyed(docs: DataFrame, text_col: str) -> tuple[Column, Column]:
    text = without_spaces(docs[text_col])
    return F.sha2(text, 256), F.xxhash64(text)


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the id of the row that stays for its text, and the group's size."""
    digest, key = _keyed(docs, text_col)
    rows = docs.select(docs[id_col].alias("doc_id"), digest.alias("text_sha256"),
                       F.char_length(F.coalesce(docs[text_col], F.lit(""))).alias("n"),
                       maybe_repeated(docs, key).alias("again"))
    alone = rows.filter("not again").select("doc_id", F.col("doc_id").alias("keep_id"),
                                            F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
                                            "text_sha256")
    again = rows.filter("again")
    groups = again.groupBy("text_sha256").agg(
        F.min_by("doc_id", F.struct(-F.col("n"), F.col("doc_id").isNull(), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"))
    settled = again.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(settled)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Rows that the filter clears are not shuffled. Of the others, each task first
    keeps its best row of a text, so a group of copies sends one row per task.
    """
    digest, key = _keyed(docs, text_col)
    flagged = docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest"),
                          F.char_length(F.coalesce(docs[text_col], F.lit(""))).alias("n"),
                          docs[id_col].alias("id"), maybe_repeated(docs, key).alias("again"))
    best = flagged.filter("again").groupBy("digest").agg(
        F.min_by("row", F.struct(-F.col("n"), F.col("id").isNull(), "id")).alias("row"))
    return flagged.filter("not again").select("row.*").unionByName(best.select("row.*"))
