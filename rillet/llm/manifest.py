"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf, the SHA-256 of its fields. Per source, the leaves in the order
of their ids form a tree of runs: up to 16 neighbours become one node of the next
level, until one node is left. The nodes left of all sources, in the order of the
sources, form one more tree, whose last node is the root.

Proofs are found by pointer jumping. A run of siblings is one table row with a
pointer to the run that holds its own digest. In each round every run takes over
the siblings that its pointer's run has gathered, and that run's pointer, so the
distance doubles and all runs reach the root after a few self-joins.

A hot source costs no more than others: rows are numbered by ranges of (source, id),
and no run has more than 16 members. Nulls are fields of their own; rows without
an id come first, and repeated rows are leaves of their own, side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rillet.session import checkpoint_root

RUN = 16
TOP = "top"  # tree of the sources' last nodes
STEP = "struct<members: array<string>, place: int>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of fields, each written as its length in bytes, a colon and its text; ``-`` if null."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                                 f.cast("string")), F.lit("-")) for f in fields]), 256)


def _tree(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``idx``, their number within ``tree``, and ``n``, how many it has.

    Rows are sorted by ranges and written once; only one count per range and tree
    is summed up, so no tree has to fit into one task.
    """
    checkpoint_root(rows.sparkSession)
    at = F.monotonically_increasing_id()
    ranged = (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
              .select("*", F.shiftright(at, 33).alias("range"), at.alias("at")).checkpoint())
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(tree, "range").agg(F.min("at").alias("first"), F.count("*").alias("here"))
              .select(tree, "range", "first", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("start"),
                      F.sum("here").over(Window.partitionBy(tree)).alias("n")))
    return (ranged.join(starts, [tree, "range"])
            .select(*rows.columns, (F.col("at") - F.col("first") + F.col("start")).alias("idx"), "n"))


def _run_id(tree: Column, level: int | Column, idx: Column) -> Column:
    """Id of the run that holds node ``idx`` of a level."""
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"),
                    F.floor(idx / F.lit(RUN)).cast("long").alias("run"))


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All runs over ``nodes`` (tree, idx, n, digest), and the last node of each tree.

    One aggregation per level, each a sixteenth of the one before.
    """
    level, runs, last = 0, None, nodes.where("n = 1").select("tree", "digest")
    nodes = nodes.where("n > 1")
    while not nodes.isEmpty():
        members = F.transform(F.sort_array(F.collect_list(F.struct("idx", "digest"))), lambda m: m["digest"])
        up = (nodes.groupBy("tree", F.floor(F.col("idx") / RUN).cast("long").alias("idx"))
              .agg(F.max("n").alias("below"), members.alias("members"))
              .select("tree", "idx", F.ceil(F.col("below") / RUN).cast("long").alias("n"), "members",
                      F.sha2(F.array_join("members", ""), 256).alias("digest"), F.lit(level).alias("level"))
              .checkpoint())
        runs = up if runs is None else runs.unionByName(up)
        last = last.unionByName(up.where("n = 1").select("tree", "digest"))
        nodes, level = up.where("n > 1").select("tree", "idx", "n", "digest"), level + 1
    if runs is None:
        runs = last.sparkSession.createDataFrame(
            [], "tree string, idx long, n long, members array<string>, digest string, level int")
    return runs, last


def _joined_up(runs: DataFrame) -> DataFrame:
    """Every run's siblings up to the root, by pointer jumping: (id, path).

    A step holds the members of a run and the place of the run's digest in the next step.
    """
    while not runs.where("up is not null").isEmpty():
        # Whoever is pointed at: all runs with a run at this distance below them.
        ahead = runs.select(F.col("id").alias("up"), F.col("path").alias("more"), F.col("up").alias("next"))
        runs = (runs.join(ahead, "up", "left")
                .select("id", F.concat("path", F.coalesce("more", F.array().cast(f"array<{STEP}>"))).alias("path"),
                        F.col("next").alias("up")).checkpoint())
    return runs.select("id", "path")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and any other columns) with subroot, root, place and path.

    ``path`` holds the runs from the leaf up to the root, ``place`` is the leaf's place in the first.
    Columns of ``leaves`` with these names are replaced.
    """
    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "place", "path")]).alias("row")
    numbered = _numbered(leaves.select(_tree(F.col("source")).alias("tree"), "doc_id", "leaf", row), "tree",
                         ["doc_id", "leaf"])
    runs, subroots = _grown(numbered.select("tree", "idx", "n", F.col("leaf").alias("digest")))
    sources = _numbered(subroots.select(F.lit(TOP).alias("top"), "tree", "digest"), "top", ["tree"])
    top_runs, roots = _grown(sources.select(F.col("top").alias("tree"), "idx", "n", "digest"))

    # Where the last node of a source goes on: its place among the sources, if there are several.
    onward = sources.select("tree", F.col("digest").alias("subroot"), F.when(F.col("n") > 1, F.struct(
        _run_id(F.lit(TOP), 0, F.col("idx")).alias("up"), (F.col("idx") % RUN).cast("int").alias("place")))
        .alias("onward"))

    def pointers(r: DataFrame, end: Column) -> DataFrame:
        """Each run with its first step and the run that holds its digest; the last run goes on at ``end``."""
        after = F.when(F.col("n") > 1, F.struct(_run_id(F.col("tree"), F.col("level") + 1, F.col("idx")).alias("up"),
                                                (F.col("idx") % RUN).cast("int").alias("place"))).otherwise(end)
        return r.select(F.struct("tree", "level", F.col("idx").alias("run")).alias("id"), F.array(
            F.struct("members", after["place"].alias("place"))).cast(f"array<{STEP}>").alias("path"),
            after["up"].alias("up"))

    nowhere = F.lit(None).cast("struct<up: struct<tree: string, level: int, run: bigint>, place: int>")
    paths = _joined_up(pointers(runs.join(onward, "tree"), F.col("onward"))
                       .unionByName(pointers(top_runs, nowhere)))
    first = F.when(F.col("n") > 1, F.struct(_run_id(F.col("tree"), 0, F.col("idx")).alias("up"),
                                            (F.col("idx") % RUN).cast("int").alias("place"))).otherwise(F.col("onward"))
    root = roots.first()  # one digest; none if there are no rows
    return (numbered.join(onward, "tree").withColumn("first", first).withColumn("id", F.col("first.up"))
            .join(paths, "id", "left")
            .select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                    F.col("first.place").alias("place"),
                    F.coalesce("path", F.array().cast(f"array<{STEP}>")).alias("path")))


def siblings_digest(place: Column, path: Column) -> Column:
    """SHA-256 of all siblings on the way to the root, level by level and left to right."""

    def step(s: Column, p: Column) -> Column:
        others = F.filter(p["members"], lambda m, i: i != s["place"])
        return F.struct(F.concat(s["text"], F.array_join(others, "")).alias("text"), p["place"].alias("place"))

    return F.aggregate(path, F.struct(F.lit("").alias("text"), place.alias("place")), step,
                       lambda s: F.sha2(s["text"], 256))


def fold(leaf: Column, place: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; the true root if the row is unchanged."""

    def step(s: Column, p: Column) -> Column:
        run = F.transform(p["members"], lambda m, i: F.when(i == s["place"], s["digest"]).otherwise(m))
        return F.struct(F.sha2(F.array_join(run, ""), 256).alias("digest"), p["place"].alias("place"))

    return F.aggregate(path, F.struct(leaf.alias("digest"), place.alias("place")), step, lambda s: s["digest"])
