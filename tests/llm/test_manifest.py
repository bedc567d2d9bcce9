"""Merkle proofs, held against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The last node, and the siblings of each leaf on the way to it."""
    nodes, places, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for k, p in enumerate(places):
            first = p // 16 * 16
            siblings[k] += [d for i, d in enumerate(nodes[first:first + 16]) if first + i != p]
            places[k] = p // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows):
    """Per leaf digest: subroot, root and the digest of its siblings (all leaves must differ)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row[2])
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(groups[s]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return {leaf: (trees[s][0], root, digest(*own, *above[i]))
            for i, s in enumerate(order) for leaf, own in zip(groups[s], trees[s][1])}


def _rows(n, sources, seed=3):
    rng = random.Random(seed)
    names = [None, *[f"é{j}" for j in range(sources)]]
    return [(rng.randrange(n) if i % 50 else None, "hot" if i % 3 else rng.choice(names), digest(str(i)))
            for i in range(n)]


@pytest.mark.parametrize("rows", [[(1, None, digest("a"))], _rows(17, 1), _rows(5000, 40),
                                  [(i, f"s{i}", digest(str(i))) for i in range(40)]],
                         ids=["one row", "two levels", "hot source", "one row a source"])
def test_proofs(spark, rows):
    # A column of the table may have a name that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("at", F.lit("x"))
    way = F.col("place"), F.col("path")
    got = manifest.prove(docs.repartition(3)).select(
        "leaf", "subroot", "root", manifest.siblings_digest(*way), manifest.fold(F.col("leaf"), *way).alias("same"),
        manifest.fold(F.lit("changed"), *way).alias("other")).collect()
    want = expected(rows)
    assert len(got) == len(rows) and {r[0]: r[1:4] for r in got} == want
    assert all(r.same == r.root != r.other for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", digest("a"))] * 20, "doc_id long, source string, leaf string")
    got = manifest.prove(docs).select("root", manifest.fold(F.col("leaf"), F.col("place"), F.col("path"))).collect()
    assert len(got) == 20 and all(a == b for a, b in got)
    assert manifest.prove(docs.limit(0)).count() == 0


def test_leaf_fields_are_written_with_their_length_in_bytes(spark):
    row = spark.range(1).select(manifest.leaf_digest(F.lit(12), F.lit(None), F.lit("é"), F.lit(""))).first()
    assert row[0] == digest("2:12", "-", "2:é", "0:")
