"""Near-duplicate documents: SimHash fingerprints that differ in a few bits.

Multi-index hashing finds the links. A fingerprint is cut into segments; two
fingerprints within the distance agree in some segment up to a small number of
bits. So each fingerprint looks up, per segment, all values within that small
Hamming ball, and every match is verified on all 64 bits.

Equal fingerprints are merged first, so exact copies cost one row. A table entry
shared by very many fingerprints (a large family of near copies) is not paired
up: its fingerprints meet at their common points instead. Two fingerprints within
the distance always have a point at most half the distance from both, so linking
each point's visitors in a chain loses no link and grows with their number only.

Null texts and texts without words have fingerprint 0 and are linked like others.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.components import components
from rillet.llm.fingerprints import fingerprint


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ball(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flips)) for r in range(radius + 1) for flips in itertools.combinations(bits, r)]


def segments(distance: int, count: int) -> list[tuple[int, list[int]]]:
    """(mask of the segment's bits, flips to look up) for each of ``count`` segments.

    With distance = count * a + b, one of the first b + 1 segments differs in at
    most a bits, or one of the others in at most a - 1.
    """
    a, b = divmod(distance, count)
    edges = [round(64 * i / count) for i in range(count + 1)]
    out = []
    for i in range(count):
        bits, radius = list(range(edges[i], edges[i + 1])), a if i <= b else a - 1
        if radius >= 0:
            out.append((_signed(sum(1 << x for x in bits)), _ball(bits, radius)))
    return out


def cheapest_count(n: int, distance: int) -> int:
    """The number of segments with the fewest look-ups and chance matches for n fingerprints.

    At most one per bit of distance, so that some segment is always searched in a ball.
    """

    def cost(count: int) -> float:
        return sum(len(flips) * (1 + n / 2 ** bin(mask & (1 << 64) - 1).count("1")) for mask, flips in segments(distance, count))

    return min(range(min(2, max(distance, 1)), max(distance, 1) + 1), key=cost)


def _bit_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def links(prints: DataFrame, distance: int, crowd: int = 2000) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``fp`` within the distance.

    Table entries with more than ``crowd`` fingerprints are linked over common
    points; the components are the same.
    """
    parts = segments(distance, cheapest_count(prints.count(), distance))
    fp = F.col("fp")
    table = prints.select("fp", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m, _ in parts]))
                          .alias("segment", "value"))
    balls = F.array(*[F.array(*map(F.lit, flips)) for _, flips in parts])
    lookups = table.select("fp", "segment", F.explode(F.get(balls, F.col("segment"))).alias("flip"), "value").select(
        "fp", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    crowded = table.groupBy("segment", "value").count().filter(F.col("count") > crowd).select("segment", "value").checkpoint()
    if crowded.isEmpty():
        points = None
    else:
        visitors = lookups.join(crowded, ["segment", "value"], "left_semi").select("fp").distinct()
        points = _common_points(visitors, distance)
        table = table.join(crowded, ["segment", "value"], "left_anti")
    q, t = lookups.alias("q"), table.alias("t")
    found = q.join(t, (F.col("q.segment") == F.col("t.segment")) & (F.col("q.value") == F.col("t.value"))
                   & (F.col("q.fp") < F.col("t.fp"))
                   & (_bit_distance(F.col("q.fp"), F.col("t.fp")) <= distance))
    found = found.select(F.col("q.fp").alias("a"), F.col("t.fp").alias("b")).distinct()
    return found if points is None else found.union(points)


def _common_points(prints: DataFrame, distance: int) -> DataFrame:
    """Edges to the smallest fingerprint at each point within half the distance.

    Two visitors of one point differ in at most twice the radius; an odd distance
    gives one of the two the larger half.
    """
    near, far = distance // 2, distance - distance // 2
    flips = F.array(*map(F.lit, _ball(list(range(64)), far)))
    at = prints.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), (F.bit_count("flip") <= near).alias("near"))
    # The smallest near visitor is within the distance of every other visitor of the point.
    centre = at.filter("near").groupBy("point").agg(F.min("fp").alias("a"))
    return at.join(centre, "point").filter("a <> fp").select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, distance: int = 4, shingle_words: int = 4, crowd: int = 2000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, fingerprint (signed long) and component: the smallest id it is linked to."""
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"),
                       fingerprint(docs[text_col], shingle_words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = components(links(prints.select("fp"), distance, crowd)).checkpoint()
    ids = prints.join(found, prints["fp"] == found["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = ids.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, *, distance: int = 4, shingle_words: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those linked to a smaller id; rows without an id stay.

    Only the ids of dropped rows meet the documents again.
    """
    found = near_duplicates(docs, distance=distance, shingle_words=shingle_words, id_col=id_col, text_col=text_col)
    extra = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(extra, docs[id_col] == extra["dropped_id"], "left_anti")
