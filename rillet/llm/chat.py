"""Chat turns of typed content parts as one training text per turn.

A turn is a list of parts: text, image, audio or document. A visitor per kind
turns a part into text: texts are escaped, everything else becomes a placeholder,
in order, while its reference and the number of tokens it will expand to are
recorded. The template then marks the turn by its role.

Control strings inside texts get a backslash after their first character (and one
more if they already have some), so no text can open or close a turn, and
``read_turns`` gives every text back exactly.

Turns with a null role or text count as empty ones; repeated rows are repeated
turns. Turns without a number come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"

_CONTROL = r"/?s>|/?(?:INST|SYS|ROLE)\]|(?:IMG|AUDIO|DOC|TEXT)\]"
_PLAIN = rf"([<\[])(\\*)(?={_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*)(?={_CONTROL})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _attachment(placeholder: str, tokens: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda part: F.struct(F.lit(placeholder).alias("text"), part["ref"].alias("ref"),
                                 F.greatest(F.coalesce(tokens(part).cast("long"), F.lit(1)), F.lit(1)).alias("tokens"))


# What becomes of a part, by its kind: its text, the attachment's reference and its expanded tokens.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": lambda part: F.struct(escape(F.coalesce(part["text"], F.lit(""))).alias("text"),
                                  F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("tokens")),
    "image": _attachment("[IMG]", lambda p: F.ceil(p["width"] / 28) * F.ceil(p["height"] / 28)),  # one per patch
    "audio": _attachment("[AUDIO]", lambda p: F.ceil(p["seconds"] * 25)),
    "document": _attachment("[DOC]", lambda p: p["pages"] * 512),
}


def visit(parts: Column) -> Column:
    """Each part as (text, ref, tokens), in order; parts of unknown kinds count as text."""

    def one(part: Column) -> Column:
        out = VISITORS["text"](part)
        for kind, visitor in VISITORS.items():
            if kind != "text":
                out = F.when(part["kind"] == kind, visitor(part)).otherwise(out)
        return out

    return F.transform(parts, one)


def text_part(text: Column) -> Column:
    """A turn that is only text, as a list of one part."""
    nothing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *[F.lit(None).cast(t).alias(n) for n, t in nothing.items()])).cast(PARTS)


def format_turns(turns: DataFrame, parts: Column, *, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role") -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_start, loss_length, attachments.

    The loss mask covers the text of assistant turns (code points of ``formatted``).
    A conversation's training text is its turns' ``formatted`` in their order.
    Nothing is shuffled.
    """
    role = F.coalesce(turns[role_col], F.lit(""))
    visited = turns.select(turns[conv_col].alias("conv_id"), turns[turn_col].alias("turn"), role.alias("role"), visit(parts).alias("v"))
    visited = visited.select("conv_id", "turn", "role", F.array_join("v.text", "").alias("body"), F.filter(
        F.transform("v", lambda x, i: F.struct(i.alias("part"), x["ref"].alias("ref"), x["tokens"].alias("tokens"))),
        lambda a: a["tokens"] > 0).alias("attachments"))
    opening = (F.when(F.col("role") == "user", "[INST]").when(F.col("role") == "system", "[SYS]")
               .when(F.col("role") == "assistant", "<s>")
               .otherwise(F.concat(F.lit("[ROLE]"), escape("role"), F.lit("[TEXT]"))))
    closing = (F.when(F.col("role") == "user", "[/INST]").when(F.col("role") == "system", "[/SYS]")
               .when(F.col("role") == "assistant", "</s>").otherwise("[/ROLE]"))
    learned = F.col("role") == "assistant"
    return visited.select(
        "conv_id", "turn", F.concat(opening, "body", closing).alias("formatted"),
        F.when(learned, F.char_length(opening)).otherwise(0).alias("loss_start"),
        F.when(learned, F.char_length("body")).otherwise(0).alias("loss_length"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """The role, text and masked text of formatted turns: conv_id, turn, role, text, loss_text, chars."""
    f = F.col("formatted")
    other = r"(?s)^\[ROLE\](.*?)\[TEXT\](.*)\[/ROLE\]$"
    role = (F.when(f.startswith("[INST]"), "user").when(f.startswith("[SYS]"), "system")
            .when(f.startswith("<s>"), "assistant").otherwise(unescape(F.regexp_extract(f, other, 1))))
    text = F.when(f.startswith("[ROLE]"), F.regexp_extract(f, other, 2)).otherwise(
        F.regexp_extract(f, r"(?s)^(?:\[INST\]|\[SYS\]|<s>)(.*)(?:\[/INST\]|\[/SYS\]|</s>)$", 1))
    masked = F.when(F.col("loss_length") > 0, F.substr(f, F.col("loss_start") + 1, F.col("loss_length"))).otherwise("")
    return formatted.select("conv_id", "turn", role.alias("role"), unescape(text).alias("text"),
                            unescape(masked).alias("loss_text"), F.char_length(f).alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of all its turns and of the text under the loss mask.

    Turns reach the digests one after the other in their order, so a conversation
    of any length needs no more memory than a few turns.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, n, chars, loss_chars, turn_hash, loss_hash = None, 0, 0, 0, None, None
        out: list[tuple] = []
        for pdf in batches:
            for conv, role, text, loss, size in zip(pdf["k"], pdf["role"], pdf["text"], pdf["loss_text"], pdf["chars"]):
                if conv != key:
                    if key is not None:
                        out.append((key, n, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
                    key, n, chars, loss_chars, turn_hash, loss_hash = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                turn_hash.update(f"{role}\n{text}\n".encode())
                loss_hash.update(loss.encode())
                n, chars, loss_chars = n + 1, chars + size, loss_chars + len(loss)
            yield _frame(out)
            out = []
        if key is not None:
            yield _frame([(key, n, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars)])

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
        return out.assign(conv_id=pd.array([int(r[0]) if r[0] else None for r in rows], dtype="Int64"))

    # As text, so that ids keep every digit and a missing id is a conversation of its own.
    keyed = turns.withColumn("k", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    ordered = keyed.repartition("k").sortWithinPartitions("k", "turn", "role", "text")
    return ordered.select("k", "role", "text", "loss_text", "chars").mapInPandas(run, schema)
