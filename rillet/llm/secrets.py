"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to names like ``password`` or ``token``, access key
ids and long hexadecimal strings. Besides these, every unbroken string of 12 or
more characters with a letter is a candidate. A window slides over it and keeps the
count of each character; one count goes down and one up per step, and the Shannon
entropy follows from the two changes. A window is random if its entropy reaches
what random strings of the same characters have, and if its letters do not follow
each other as they do in words: common pairs, and vowels beside consonants. The part covered by random windows
is reported as ``entropy``, unless the string matches the allow-list. Strings under
12 characters have too few pairs of letters to tell them from words.

Everything is built-in column functions, so whole texts stay in the JVM. Null
texts count as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.spans import SPANS, match_spans
from rillet.llm.text import let

ASSIGN = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
          r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
KINDS = ("assign", "access", "hex", "entropy")

SHORTEST, WINDOW = 12, 20  # a string shorter than the window is one window
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# The characters of a string, and the bits per character that 99% of random strings of
# them reach, for windows of 12 to 20 characters. The first pattern that fits counts.
CLASSES = (
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", (2.34, 2.42, 2.54, 2.59, 2.67, 2.71, 2.77, 2.82, 2.85)),
    (r"^(?:[a-z+/_=-]+|[A-Z+/_=-]+)$", (2.61, 2.70, 2.79, 2.90, 2.96, 3.03, 3.11, 3.14, 3.20)),
    (r"^[A-Z0-9+/_=-]+$", (2.73, 2.80, 2.93, 2.99, 3.06, 3.15, 3.22, 3.27, 3.33)),
    (r"^[a-z0-9+/_=-]+$", (2.77, 2.85, 2.97, 3.04, 3.13, 3.20, 3.26, 3.31, 3.39)),
    (r"^[A-Za-z+/_=-]+$", (2.84, 3.01, 3.16, 3.17, 3.31, 3.36, 3.44, 3.49, 3.56)),
    ("", (3.00, 3.07, 3.16, 3.30, 3.31, 3.43, 3.51, 3.60, 3.63)),
)
# The most common pairs of letters in words of European languages; random letters have one in five.
PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro "
    "ic ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so "
    "rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl "
    "ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ke oo ag ap gr od do uc ei rm ep tt da du qu ue um au ck pt ph sc")
VOWELS = "aeiouyAEIOUY"
# Common pairs and changes between vowel and consonant, per character, that words reach.
WORDLIKE = 0.95
# Strings that look random and are no secrets: identifiers, dates in names, runs of the alphabet, examples.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    r"^[A-Za-z]+(?:[-_/=][A-Za-z]+)*[-_/=]?[0-9]{1,8}$",
    r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]?[0-9]{0,6}Z?$",
)


def _random_part(hit: Column) -> Column:
    """(first, end) of the characters that random windows cover; nulls if none."""
    x_log_x = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)])
    width = F.least(F.char_length(hit), F.lit(WINDOW))
    least = F.coalesce(*[F.when(hit.rlike(p), F.get(F.array(*map(F.lit, bits)), width - SHORTEST)) for p, bits in CLASSES])

    def follows(before: Column, c: Column) -> Column:
        """0 to 2: how much two letters in a row look like a part of a word."""
        common = F.instr(F.lit(PAIRS), F.lower(F.concat(before, c))) > 0
        changes = (F.instr(F.lit(VOWELS), before) > 0) != (F.instr(F.lit(VOWELS), c) > 0)
        return common.cast("int") + changes.cast("int")

    # Of each character: its number, and how it follows the one before.
    chars = let(F.split(hit, ""), lambda all_chars: F.transform(all_chars, lambda c, i: F.struct(
        (F.instr(F.lit(ALPHABET), c) - 1).alias("code"),
        F.when(i > 0, follows(F.get(all_chars, i - 1), c)).otherwise(0).alias("pair"))))

    def slide(given: Column) -> Column:
        chars, width, least = given["chars"], given["width"], given["least"]
        none = F.struct(F.lit(-1).alias("code"), F.lit(0).alias("pair"))
        leaving = F.concat(F.array_repeat(none, width), chars)
        steps = F.zip_with(chars, F.slice(leaving, F.lit(1), F.size(chars)), lambda a, b: F.struct(
            a["code"].alias("new"), b["code"].alias("old"), (a["pair"] - b["pair"]).alias("pairs")))

        def step(acc: Column, move: Column) -> Column:
            out, same = F.coalesce(F.get(acc["counts"], move["old"]), F.lit(0)), move["new"] == move["old"]
            into = F.get(acc["counts"], move["new"])
            change = (F.get(x_log_x, F.greatest(out - 1, F.lit(0))) - F.get(x_log_x, out)
                      + F.get(x_log_x, into + 1) - F.get(x_log_x, into))
            total = acc["total"] + F.when(same, 0.0).otherwise(change)
            counts = F.when(same, acc["counts"]).otherwise(F.transform(
                acc["counts"], lambda n, k: n + (k == move["new"]).cast("int") - (k == move["old"]).cast("int")))
            pairs = acc["pairs"] + move["pairs"]
            high = (acc["at"] >= width - 1) & (pairs < WORDLIKE * width) & (F.log2(width) - total / width >= least)
            return F.struct(
                (acc["at"] + 1).alias("at"), counts.alias("counts"), total.alias("total"), pairs.alias("pairs"),
                F.when(high & acc["first"].isNull(), acc["at"] - width + 1).otherwise(acc["first"]).alias("first"),
                F.when(high, acc["at"] + 1).otherwise(acc["end"]).alias("end"))

        start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(0).alias("pairs"), F.lit(None).cast("int").alias("first"),
                         F.lit(None).cast("int").alias("end"))
        return F.aggregate(steps, start, step, lambda acc: F.struct(acc["first"].alias("first"), acc["end"].alias("end")))

    return let(F.struct(chars.alias("chars"), width.alias("width"), least.alias("least")), slide)


def entropy_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of kind ``entropy`` in a text that is not null."""

    def candidate(hit: Column) -> Column:
        fine = hit.rlike("[A-Za-z]")
        for pattern in allowed:
            fine = fine & ~hit.rlike(pattern)
        return fine

    def random_span(span: Column) -> Column:
        return let(_random_part(span["hit"]), lambda p: F.struct(
            (span["start"] + p["first"]).alias("start"), span["rank"], (span["start"] + p["end"]).alias("end"),
            span["kind"], F.substr(span["hit"], p["first"] + 1, p["end"] - p["first"]).alias("hit")))

    found = F.transform(match_spans(text, CANDIDATE, "entropy", 3, candidate), random_span)
    return F.filter(found, lambda s: s["start"].isNotNull()).cast(SPANS)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text: spans of the kinds in ``KINDS`` with their strings."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        match_spans(text, ASSIGN, "assign", 0, lambda h: F.char_length(F.regexp_extract(h, ASSIGN, 1)) >= 8),
        match_spans(text, ACCESS, "access", 1, lambda h: F.char_length(h) >= 16),
        match_spans(text, HEX, "hex", 2), entropy_spans(text, allowed))


def scan(docs: DataFrame, *, allowed: tuple[str, ...] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with its secrets, an array of (start, rank, end, kind, hit)."""
    return docs.select(docs[id_col].alias("doc_id"), secret_spans(docs[text_col], allowed).alias("secrets"))
