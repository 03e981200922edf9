"""Chat formatting: typed content parts flattened into one training text.

A turn has a role and content parts, each a text, image, audio clip or document.
Visiting the parts in order turns texts into themselves and every other part
into a placeholder; its reference and the number of tokens that the model will
put in its place are recorded beside the text.  The template is

    <|turn|>role<|text|>content<|end|>

Control strings inside a text, those of other common templates too, are
escaped by a backslash after their first character, so that a text can't forge a
turn.  Neighbouring texts are joined first, as a control string may lie across them.  The escape is reversible: ``read_turns`` gives back the exact texts.

Defined results: a null role, text or list of parts is empty.  Turns are ordered
by number, nulls first, and on a tie by role and content; repeated turns all
stay.  Turns without a ``conv_id`` form one conversation.  A conversation becomes one string, so one task holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that a part stands for where it names no number itself.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART_TYPE = "array<struct<type: string, text: string, ref: string, tokens: int>>"

#: What follows the first character of a control string, in an unescaped text.
_ANGLE = r"\\*(?:\||/?s>|</?SYS>>)"
_SQUARE = r"\\*/?INST\]"


def escape(text: Column) -> Column:
    """Break control strings by one more backslash after their first character."""
    return F.regexp_replace(text, rf"<(?={_ANGLE})|\[(?={_SQUARE})", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"(<)\\(?={_ANGLE})|(\[)\\(?={_SQUARE})", "$1$2")


def text_part(text: Column) -> Column:
    """The parts of a turn that is a plain text."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens"))
    ).cast(PART_TYPE)


def _visit(seen: Column, part: Column) -> Column:
    """Add a part: a text to the run of texts at the end, anything else as the placeholder of its type."""
    is_text = part["type"] == "text"
    placeholder = F.concat(seen["done"], escape(seen["texts"]), F.lit("<|"), part["type"], F.lit("|>"))
    run = F.concat(seen["texts"], F.coalesce(part["text"], F.lit("")))
    return F.struct(
        F.when(is_text, seen["done"]).otherwise(placeholder).alias("done"),
        F.when(is_text, run).otherwise("").alias("texts"),
    )


def _content(parts: Column) -> Column:
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("texts"))
    return F.aggregate(parts, nothing, _visit, lambda seen: F.concat(seen["done"], escape(seen["texts"])))


def _attachment(part: Column) -> Column:
    usual = F.create_map(*[F.lit(x) for pair in EXPANDED_TOKENS.items() for x in pair])
    tokens = F.coalesce(part["tokens"], F.element_at(usual, part["type"]), F.lit(0))
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns ``conv_id``, ``formatted``, ``loss`` (start and end, in code points, of
    the assistant's contents), ``attachments`` (``type``, ``ref`` and ``tokens``, in
    the order of their placeholders) and ``attachment_tokens``, their sum.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(PART_TYPE)), lambda p: p["type"].isNotNull())
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
        _content(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"] != "text"), _attachment).alias("attachments"),
    )
    length = F.char_length("head") + F.char_length("content") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(length).over(order), F.lit(0)))
    start = F.col("at") + F.char_length("head")
    loss = F.when(
        F.col("role") == "assistant",
        F.struct(start.alias("start"), (start + F.char_length("content")).alias("end")),
    )
    text = F.concat("head", "content", F.lit(END))
    turn = F.struct("at", text.alias("text"), loss.alias("loss"), "attachments")
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return chats.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text``, unescaped."""
    turns = F.split(formatted, r"<\|turn\|>")
    turns = F.slice(turns, 2, F.size(turns))  # nothing stands before the first mark
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped and without anything in between."""
    pieces = F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(pieces, "")
