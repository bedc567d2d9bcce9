import random

from pyspark.sql import functions as F

from rillet.operators import ordered


def brute_runs(values_by_group):
    out = set()
    for g, vals in values_by_group.items():
        present = set(vals)
        lo, hi = min(present), max(present)
        v = lo
        while v < hi:
            if v not in present:
                s = v
                while v not in present:
                    v += 1
                out.add((g, s, v - 1, v - s))
            v += 1
    return out


def test_missing_runs_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    groups = {}
    for g in ["hot", "a", "b", "single"]:
        n = 3000 if g == "hot" else (1 if g == "single" else 200)
        vals = [rnd.randrange(0, n * 2) for _ in range(n)] + [5, 5]
        groups[g] = vals
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.gap_start, r.gap_end, r.missing)
           for r in ordered.missing_runs(df, ["g"], "v").collect()}
    assert got == brute_runs(groups)


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rnd.randrange(50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, id long, n long")
    got = {}
    for r in ordered.top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 10,
                                     salt_on=["id"]).collect():
        got.setdefault(r.g, []).append((r["rank"], r.id))
    want = {}
    for g in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want[g] = [(i + 1, r[1]) for i, r in enumerate(best)]
    assert {g: sorted(v) for g, v in got.items()} == want


def test_latest_per_key_breaks_ties_by_later_columns(spark):
    df = spark.createDataFrame([(1, 5, "p", 0, "a"), (1, 5, "p", 1, "b"), (2, None, "p", 0, "c")],
                               "id long, lsn long, topic string, offset long, v string")
    got = {r.id: r.v for r in ordered.latest_per_key(df, ["id"], ["lsn", "topic", "offset"], ["v"])
           .collect()}
    assert got == {1: "b", 2: "c"}


def test_neighbors_match_lag_lead_with_a_hot_key(spark):
    from pyspark.sql import Window

    from rillet.operators.sequence import neighbors
    rnd = random.Random(1)
    rows = [("t", 7 if rnd.random() < 0.4 else rnd.choice([None, *range(40)]), i // 2, i % 2,
             rnd.choice(["A", "B", None])) for i in range(6000)]
    df = spark.createDataFrame(rows, "tb string, id long, lsn long, tie int, st string")
    got = neighbors(df, ["tb", "id"], ["lsn", "tie"], ["st", "lsn"], partitions=12)
    w = Window.partitionBy("tb", "id").orderBy("lsn", "tie")
    want = df.select("*", F.lag("st").over(w).alias("prev_st"), F.lead("st").over(w).alias("next_st"),
                     F.lag("lsn").over(w).alias("prev_lsn"), F.lead("lsn").over(w).alias("next_lsn"))
    want = want.select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _running_rows(spark):
    rnd = random.Random(5)
    rows = [(7 if rnd.random() < 0.4 else rnd.choice([None, *range(30)]), i,
             rnd.choice([None, None, rnd.randrange(1000)])) for i in range(5000)]
    return spark.createDataFrame(rows, "k long, o long, v long")


def test_running_last_and_min_match_windows(spark):
    from pyspark.sql import Window

    from rillet.operators.sequence import running
    df = _running_rows(spark)
    w = Window.partitionBy("k").orderBy("o")
    cases = [
        ("last", False, True, F.last("v", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0))),
        ("min", True, False, F.min("v").over(w.rowsBetween(1, Window.unboundedFollowing))),
        ("min", False, True, F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0))),
    ]
    for how, following, inclusive, expr in cases:
        got = running(df, ["k"], ["o"], "v", "r", how=how, following=following,
                      inclusive=inclusive, partitions=11)
        want = df.withColumn("r", expr)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0, (how, following, inclusive)


def test_sequences_keep_large_integers_beside_nulls(spark):
    from rillet.operators.sequence import neighbors, running
    big = 2 ** 60
    rows = [(big + k, None if o == 2 else big + o, o) for k in (1, 2) for o in range(1, 6)]
    df = spark.createDataFrame(rows, "k long, v long, o long")
    for parts in (1, 4):
        got = {(r.k, r.o): (r.prev_v, r.next_v)
               for r in neighbors(df, ["k"], ["o"], ["v"], partitions=parts).collect()}
        v = {(k, o): x for k, x, o in rows}
        assert got == {(k, o): (v.get((k, o - 1)), v.get((k, o + 1))) for k, _, o in rows}
        got = {(r.k, r.o): r.r
               for r in running(df, ["k"], ["o"], "v", "r", partitions=parts).collect()}
        assert got == {(k, o): big + 1 if o == 2 else big + o for k, _, o in rows}


def test_sequences_of_empty_tables_are_empty(spark):
    from rillet.operators.sequence import neighbors, running
    df = spark.createDataFrame([], "k long, v long, o long")
    assert neighbors(df, ["k"], ["o"], ["v"]).count() == 0
    assert running(df, ["k"], ["o"], "v", "r").count() == 0
