"""Chat turns as training text, with typed content parts and a loss mask.

A turn's content is a list of parts. Text is written out; an image, audio or
document part leaves a placeholder in its place, and its reference and the
number of tokens that the placeholder stands for are recorded in order. Texts
can't forge a turn mark or placeholder: a backslash is slipped into everything
that looks like one, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
ATTACHMENTS = ["image", "audio", "document"]
START, STOP = "<|im_start|>", "<|im_end|>\n"
#: Who speaks the text that a model learns to produce.
SPEAKER = "assistant"
#: Pixels along an image tile's side, which is one token; tokens of a second of audio and of a document's page.
TILE, SECOND, PAGE = 28, 25, 600


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role must fit on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """Content that is a single text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *(
        F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages")))).cast(PARTS)


def _placeholder(kind: Column) -> Column:
    """What stands for an attachment; of an unknown type only that it is there, as a type could hold a mark."""
    return F.concat(F.lit("<|"), F.when(kind.isin(*ATTACHMENTS), kind).otherwise("unknown"), F.lit("|>"))


def _visit(parts: Column) -> Column:
    """All parts in the output. Texts that follow one another are escaped as one, as a mark could be split among them."""
    def step(state: Column, part: Column) -> Column:
        is_text = part["type"].eqNullSafe("text")
        text = F.coalesce(part["text"], F.lit(""))
        return F.struct(F.when(is_text, state["done"]).otherwise(F.concat(state["done"], escape(state["text"]), _placeholder(part["type"]))).alias("done"),
                        F.when(is_text, F.concat(state["text"], text)).otherwise("").alias("text"))
    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), step,
                       lambda state: F.concat(state["done"], escape(state["text"])))


def _expanded(part: Column) -> Column:
    """Tokens that a placeholder stands for."""
    tiles = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / TILE)
    return (F.when(part["type"] == "image", tiles("width") * tiles("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * SECOND))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * PAGE).otherwise(0)).cast("bigint")


def format_turns(turns: DataFrame) -> DataFrame:
    """Each of ``turns`` (conv_id, turn, role, parts) as text: ``conv_id, turn, formatted, loss, attachments``.

    ``loss`` has the start and end (code points, end exclusive) of what a model
    learns to produce, null for other speakers' turns. ``attachments`` lists
    type, uri and tokens of the placeholders in order. Rows stay where they
    are; nothing is shuffled. Null roles, parts and texts count as empty.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts")).select(
        "conv_id", "turn", "role", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        _visit(F.col("parts")).alias("body"),
        F.transform(F.filter("parts", lambda p: ~p["type"].eqNullSafe("text")), lambda p: F.struct(
            p["type"].alias("type"), p["uri"].alias("uri"), _expanded(p).alias("tokens"))).alias("attachments"))
    start = F.length("head")
    loss = F.when(F.col("role") == SPEAKER, F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    return rows.select("conv_id", "turn", F.concat("head", "body", F.lit(STOP)).alias("formatted"), loss.alias("loss"),
                       "attachments")


def join_conversations(formatted: DataFrame) -> DataFrame:
    """One row for each conversation of ``format_turns``: ``conv_id, formatted, loss, attachments``.

    Turns stand in the order of turn, nulls first, and rows with the same turn in
    that of their text. ``loss`` has one entry for each turn, with offsets
    within it. A conversation has to fit into one row here; ``format_turns``
    alone has no such bound.
    """
    turn = F.struct("turn", "formatted", "loss", "attachments")
    grouped = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.formatted", "").alias("formatted"),
                          F.col("turns.loss").alias("loss"), F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>, texts unescaped."""
    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(STOP))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))
    return F.transform(_turn_texts(formatted), read)


def _turn_texts(formatted: Column) -> Column:
    """Each turn without its start mark."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.slice(parts, F.lit(2), F.size(parts))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    pairs = F.arrays_zip(_turn_texts(formatted).alias("turn"), loss.alias("loss"))
    return F.transform(F.filter(pairs, lambda p: p["loss"].isNotNull()), lambda p: unescape(F.substring(
        p["turn"], p["loss"]["start"] + 1 - len(START), p["loss"]["end"] - p["loss"]["start"])))
