"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. Formatting visits the
parts in order, writes text with its control strings escaped and every attachment as a
placeholder, and records which attachment stands where and how many tokens it expands to.
A conversation becomes one string with turn marks, a loss mask over the assistant's text,
and can be read back exactly.

The marks are ``<|role|>`` ... ``<|end|>`` and ``<|image|>`` and the like. A backslash in
text escapes the character behind it: it stands before every backslash and before each bar
that could complete a mark, so no text can form one, and reading back removes it.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, ref: string, units: bigint>>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
TURN_END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no mark can occur, not even together with text around it."""
    return F.regexp_replace(text, r"\\|(?<=<)\||^\|", r"\\$0")


def escape_role(role: Column) -> Column:
    """A role that cannot end its own mark."""
    return F.regexp_replace(role, r"[\\|>]", r"\\$0")


def unescape(text: Column) -> Column:
    """The text or role behind its escaped form."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit(part: Column) -> Column:
    """One part as written: escaped text, or a placeholder for an attachment."""
    return F.when(part["type"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _expanded(part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = F.when(part["type"] == kind, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return tokens


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units"))).cast(PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and `parts`.

    Returns conv_id, `formatted`, `loss_spans` (start and length in code points of each
    assistant message) and `attachments` (turn order, part order, type, ref and expanded
    tokens). Turns go by number, equal numbers by role and content, a null number first; a
    null role or text is empty, a null or unknown part type is text. Repeated rows are
    repeated turns. Other columns are not read.
    """
    role = F.coalesce("role", F.lit(""))
    attached = F.filter(F.transform("parts", lambda p, i: F.struct(
        i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))),
        lambda a: a["type"].isin(*TOKENS_PER_UNIT))
    written = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"),
        F.coalesce(F.array_join(F.transform("parts", _visit), ""), F.lit("")).alias("body"),
        F.coalesce(attached, F.array().cast("array<struct<part:int,type:string,ref:string,tokens:bigint>>")).alias("attached"),
    ).alias("turn"))
    gathered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), escape_role(t["role"]), F.lit("|>"))
    sizes = F.transform("turns", lambda t: F.struct(
        F.length(head(t)).alias("head"), F.length(t["body"]).alias("body"), (t["role"] == "assistant").alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(sizes, start, lambda done, t: F.struct(
        (done["at"] + t["head"] + t["body"] + len(TURN_END)).alias("at"),
        F.when(t["learn"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + t["head"]).alias("start"), t["body"].alias("length"))))).otherwise(done["spans"]).alias("spans")))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["body"], F.lit(TURN_END))), "").alias("formatted"),
        spans["spans"].alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
            i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of (role, text).

    Placeholders of attachments stay in the text as written.
    """
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)).alias("role"),
        unescape(F.substr(t, F.locate("|>", t, 3) + 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and digest what the output says.

    Turns are read back from the formatted string and the learned text through the loss
    spans: turn count and hash, characters and hash of learned text, formatted length.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", s["start"] + 1, s["length"]))), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("read"), learned.alias("learned"), "formatted")
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
