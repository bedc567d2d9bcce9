"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so a policy is only a mask: policies can be changed,
compared and ablated later without reading a text again.

All of it is built-in column functions. Null texts have no words; their ledger
shows the failed length rule, as for empty texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.text import SPACES, let, without_spaces, words

SYMBOLS = "#*$%&|<>"

# A rule fails if its function of the measurements is true; its bit is its place in this list.
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "many_symbols": lambda m: 4 * m["n_symbols"] > m["word_chars"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
}

# Policy version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str | tuple[str, ...]) -> int:
    names = POLICIES[policy] if isinstance(policy, str) else policy
    return sum(1 << list(RULES).index(name) for name in names)


def _repeat_words(words: Column, window: int = 3) -> Column:
    """Words inside windows of words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted by hash; their places then cover the words.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        places = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x)), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        total = F.aggregate(F.sort_array(places), start, lambda acc, i: F.struct(
            (acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"), (i + window).alias("end")), lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) < window, 0).otherwise(let(hashes, covered))


def _measure(text: Column) -> Column:
    """Struct of what the rules look at."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.struct(
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated"))).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
        F.char_length(without_spaces(text)).alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))


def ledger(text: Column) -> Column:
    """Struct of a text's measurements and ``failed``, one bit per failed rule."""

    def judged(m: Column) -> Column:
        found = {"n_words": m["words"]["n"], "word_chars": m["word_chars"], "n_symbols": m["n_symbols"],
                 "n_lines": m["lines"]["n"], "n_dup_lines": m["lines"]["repeated"], "n_repeat_words": m["words"]["repeated"]}
        found = {name: value.cast("long") for name, value in found.items()}
        failed = sum((rule(found).cast("long") * (1 << bit) for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
        return F.struct(*[value.alias(name) for name, value in found.items()], failed.alias("failed"))

    return let(_measure(F.coalesce(text, F.lit(""))), judged)


def passes(failed: Column, policy: str | tuple[str, ...]) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows that a policy keeps, with their columns unchanged."""
    return docs.filter(passes(ledger(docs[text_col])["failed"], policy))


def ablations(failed: DataFrame, policy: str | tuple[str, ...]) -> DataFrame:
    """What each rule of a policy does, from the column ``failed`` alone.

    Columns: rule, n_failed (documents it fails), n_alone (documents that only it
    rejects, so that would return without it), n_kept (kept by the whole policy).
    """
    mask = policy_mask(policy)
    names = POLICIES[policy] if isinstance(policy, str) else policy
    # Few distinct bit patterns are left after the first count.
    counts = failed.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(policy_mask((n,))).cast("long").alias("bit")) for n in names])
    r = counts.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.rule", "r.bit")
    count_if = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0))
    return r.groupBy("rule").agg(
        count_if(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count_if(F.col("bits") == F.col("bit")).alias("n_alone"), count_if(F.col("bits") == 0).alias("n_kept"))
