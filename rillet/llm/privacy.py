"""Personal data in texts, and the words that give it away.

Known forms of personal data (e-mail and IP addresses, card and phone numbers)
are found by pattern and check. A text can still disclose them by what stands
beside them: if a name appears almost only next to one address, leaving the name
in place reveals the address. So the corpus is asked how strongly each word near
an entity reveals it:

    disclosure(word, entity) = PMI(word; entity) / information(entity)
                             = log(N * n_both * d / (n_word * n_entity)) / log(N / n_entity)

It is near 1 if the word occurs with this entity only, and 0 if it says nothing.
The discount d = 1 - 1 / (different surroundings of the pair) makes small counts
weaker evidence: one surrounding, copied or not, is none, and two can be enough.
All other numbers count different texts, so copies change nothing. Words above a first threshold are generalised, above a second removed.

Everything is built-in DataFrame functions. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.spans import SPANS, match_spans, no_spans, placed
from rillet.llm.text import let

_LOCAL = "A-Za-z0-9._%+-"
# The look-behinds only skip starts inside a run that was refused as a whole; \G is the end of the last match.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")

CONTEXT = 60  # characters on either side in which words count as standing near
BROADCAST_WORDS = 500_000  # more words than this are joined by a shuffle
SAMPLES = 10  # every text, every 8th, ... every 8**9th
BLOCKS = r"(?s).{1,1000}+"  # a text cut every 1000 characters
PIECE = r"(?s).{1,1000}+[\p{L}\p{M}]*+"  # a part of a text that ends with no word cut
WORD = r"(?<![\p{L}\p{M}])[\p{L}\p{M}]{3,}+"


def _digits(hit: Column) -> Column:
    return F.translate(hit, " ().+-", "")


def entity_spans(text: Column) -> Column:
    """Personal data of known forms in a text: spans of the first four kinds in ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return F.concat(
        match_spans(text, EMAIL, "email", 0),
        match_spans(text, IP, "ip", 1, lambda h: h.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        match_spans(text, CARD, "card", 2, lambda h: F.char_length(_digits(h)).between(14, 19) & F.call_function("luhn_check", _digits(h))),
        match_spans(text, PHONE, "phone", 3, lambda h: F.char_length(_digits(h)).between(10, 15)))


def _with_sides(text: Column, spans: Column) -> Column:
    """The spans, and for each the text just before and after it with the place where each part starts.

    Parts are cut from blocks of the text, so that a late place takes no longer than an early one.
    """
    blocks = F.when(F.size(spans) > 0, F.regexp_extract_all(text, F.lit(BLOCKS), F.lit(0)))

    def side(blocks: Column, start: Column, size: Column) -> Column:
        n = F.floor(start / 1000).cast("int")
        near = F.concat(F.coalesce(F.get(blocks, n), F.lit("")), F.coalesce(F.get(blocks, n + 1), F.lit("")))
        return F.struct(start.alias("at"), F.substr(near, start - n * 1000 + 1, size).alias("part"))

    def sides(blocks: Column, span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT, F.lit(0))
        return F.array(side(blocks, start, span["start"] - start), side(blocks, span["end"], F.lit(CONTEXT)))

    return F.struct(spans.alias("spans"), let(blocks, lambda b: F.transform(spans, lambda s: sides(b, s))).alias("sides"))


def _pieces(text: Column) -> Column:
    """The parts of a text with the place where each starts, so that long texts take no longer per word."""
    return placed(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)),
                              lambda p: F.struct(F.char_length(p).alias("size"), p.alias("text"))))


def word_places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Every place of the given words (one column ``word``, each once) in texts (doc_id, text_hash, text).

    Places are worked out only in parts of texts that hold one of the words.
    """
    parts = texts.select("doc_id", "text_hash", F.explode(_pieces(F.col("text"))).alias("p"))
    parts = parts.select("doc_id", "text_hash", "p.at", F.col("p.part.text").alias("part"))
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("part"), F.lit(WORD), F.lit(0)))).alias("word")
    if words.count() <= BROADCAST_WORDS:
        held = parts.select("*", word).join(F.broadcast(words), "word")
    else:  # the parts themselves are not repeated for each of their words
        held = parts.join(parts.select("text_hash", "at", word).join(words, "word").distinct(), ["text_hash", "at"])
    places = held.select("doc_id", "text_hash", "word", "at", F.explode(F.filter(
        match_spans(F.col("part"), WORD, "term", 4), lambda w: F.lower(w["hit"]) == F.col("word"))).alias("w"))
    return places.select("word", "doc_id", "text_hash", F.col("w.hit").alias("hit"),
                         (F.col("at") + F.col("w.start")).alias("start"), (F.col("at") + F.col("w.end")).alias("end"))


def texts_at_least(texts: DataFrame) -> DataFrame:
    """For each ``word`` of the texts (text_hash, text), a number ``n_word`` of different ones it is in at least.

    Texts fall into 64 classes by hash; the classes a word is met in are at most its texts.
    For frequent words the same is done with every 8th text, every 64th and so on: once half
    of the classes are met, a quarter of the number estimated from them is taken, which is too
    high for fewer than one word in a hundred thousand. One row per word and task is moved.
    """
    h = F.col("text_hash")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    zeros = sum((F.pmod(F.shiftright(h, 6), F.lit(8 ** j)) == 0).cast("int") for j in range(1, SAMPLES))
    met = texts.select(bit.alias("bit"), zeros.alias("sample"), F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word")).groupBy("word").agg(
            *[F.bit_or(F.when(F.col("sample") >= j, F.col("bit"))).alias(f"met_{j}") for j in range(SAMPLES)])
    counts = [F.bit_count(f"met_{j}") for j in range(SAMPLES)]
    estimates = [F.when(c >= 32, -16.0 * F.log(1 - F.least(c, F.lit(63)) / 64) * 8 ** j) for j, c in enumerate(counts)]
    return met.select("word", F.greatest(counts[0].cast("double"), *estimates).alias("n_word"))


def disclosing_words(near: DataFrame, texts: DataFrame, *, generalise_at: float) -> tuple[DataFrame, DataFrame]:
    """Pairs (entity, word, disclosure) of words that reveal an entity they stand near, and places of these words.

    ``near`` has one row per entity and word beside it: entity, word, context,
    text_hash. The places are those in all ``texts`` and include some other words.
    """
    n = texts.select("text_hash").distinct().count()
    both = near.groupBy("entity", "word").agg(F.countDistinct("text_hash").alias("n_both"),
                                              F.countDistinct("context").alias("contexts")).filter("contexts > 1")
    entities = near.groupBy("entity").agg(F.countDistinct("text_hash").alias("n_entity")).filter(F.col("n_entity") < n)

    def told(pairs: DataFrame) -> DataFrame:
        evidence = F.col("n_both") * (1 - 1 / F.col("contexts"))
        share = (F.log(n * evidence / (F.greatest("n_word", "n_both") * F.col("n_entity"))) / F.log(n / F.col("n_entity")))
        return pairs.withColumn("disclosure", share).filter(F.col("disclosure") >= generalise_at)

    # Only words that pass with a number of texts below their true one are counted exactly.
    classes = texts_at_least(texts)
    hopeful = told(both.join(entities, "entity").join(classes, "word")).drop("n_word", "disclosure").checkpoint()
    places = word_places(texts, hopeful.select("word").distinct()).checkpoint()
    exact = places.select("word", "text_hash").distinct().groupBy("word").agg(F.count("*").alias("n_word"))
    return told(hopeful.join(exact, "word")).select("entity", "word", "disclosure"), places


def find(docs: DataFrame, *, generalise_at: float = 0.8, remove_at: float = 0.95,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id and text_hash with its ``spans``: personal data and disclosing words.

    Spans of kind ``term`` have the replacement in ``hit``: the word's general
    form, or nothing for a word that is to be removed. Words inside an entity are
    not reported again. Rows with equal id and text get equal spans.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    found = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash"), let(
        entity_spans(text), lambda e: _with_sides(text, e)).alias("found")).checkpoint()
    near = found.select("text_hash", F.explode(F.arrays_zip("found.spans", "found.sides")).alias("e"))
    near = near.select("text_hash", F.lower("e.spans.hit").alias("entity"),
                       F.xxhash64("e.sides.part").alias("context"), F.explode("e.sides").alias("s"))
    near = near.select("text_hash", "entity", "context", F.explode(
        F.regexp_extract_all(F.lower("s.part"), F.lit(WORD), F.lit(0))).alias("word"))
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    telling, places = disclosing_words(near, texts, generalise_at=generalise_at)
    general = F.when(F.col("hit").rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    # A disclosing word reveals its entity wherever it stands, so every place counts.
    terms = (places.join(telling.groupBy("word").agg(F.max("disclosure").alias("disclosure")), "word")
             .groupBy("doc_id", "text_hash", "start", "end", "hit")
             .agg(F.max("disclosure").alias("d")).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
                 "start", F.lit(4).alias("rank"), "end", F.lit("term").alias("kind"),
                 F.when(F.col("d") >= remove_at, "").otherwise(general).alias("hit"))).cast(SPANS).alias("terms")))
    f, t = found.alias("f"), terms.alias("t")
    same = F.col("f.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("f.text_hash") == F.col("t.text_hash"))
    outside = F.filter(F.coalesce("terms", no_spans()), lambda w: ~F.exists(
        F.col("found.spans"), lambda e: (w["start"] < e["end"]) & (e["start"] < w["end"])))
    return f.join(t, same, "left").select("f.doc_id", "f.text_hash", F.sort_array(F.concat("found.spans", outside)).alias("spans"))


def sanitise(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """The table with its texts sanitised; null texts stay null."""
    found = find(docs, id_col=id_col, text_col=text_col, **thresholds).distinct().select(
        F.struct("doc_id", "text_hash", "spans").alias("_found"))
    same = docs[id_col].eqNullSafe(found["_found.doc_id"]) & (
        F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == found["_found.text_hash"])
    text = F.when(docs[text_col].isNotNull(), sanitised(docs[text_col], F.col("_found.spans")))
    return docs.join(found, same).select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities as ``[EMAIL]`` and so on, and disclosing words generalised or removed."""

    def step(acc: Column, s: Column) -> Column:
        put = F.when(s["kind"] == "term", s["hit"]).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        before = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        # A span that overlaps the one before only extends what is replaced.
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] < acc["at"], acc["out"]).otherwise(
            F.concat(acc["out"], F.array(before, put))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(F.sort_array(spans), start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substr(text, acc["at"] + 1, F.char_length(text))))
