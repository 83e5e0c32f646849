"""Chat formatting checked by a grammar round trip.

A conversation becomes one text, turn by turn::

    <turn>ROLE
    TEXT
    </turn>

The text is parsed again and compared with its source.  Content that a
parser would take for a marker gets a backslash before the marker; so does a
marker that already has some, which makes the escape reversible.  Content
without conflicts stays as it is.

The loss mask lists the assistant texts: number of the turn (from 0), first
character within the turn's part of the text (from 0) and length.

Turns are ordered by turn number, then role, then text; null numbers come
first.  A null role or text counts as empty.  Repeated rows are repeated
turns.  Rows without conv_id form one conversation, whose id is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER = r"\\*+</?turn>"
_OPEN = r"(?<!\\)(?=<turn>)"


def escape(text: Column) -> Column:
    """A backslash more before every marker."""
    return F.regexp_replace(text, rf"(?<!\\)({_MARKER})", r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash away before every marker that has any."""
    return F.regexp_replace(text, rf"(?<!\\)\\({_MARKER})", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """One turn of the template; the role is percent-encoded."""
    return F.concat(F.lit("<turn>"), F.url_encode(role), F.lit("\n"), text, F.lit("\n</turn>\n"))


def parse_turns(chat: Column) -> Column:
    """Role and text of each turn of a formatted text."""

    def parse(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        # The text ends at the first marker that closes a turn.
        text = F.split(F.substring(part, F.char_length(line) + 2, F.char_length(part)), r"(?<!\\)</turn>", 2)[0]
        return F.struct(
            F.url_decode(F.regexp_replace(line, "^<turn>", "")).alias("role"),
            unescape(F.substring(text, F.lit(1), F.char_length(text) - 1)).alias("text"),
        )

    return F.transform(F.split(chat, _OPEN), parse)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rows of conv_id, n_turns, chat (the formatted text), loss_mask and
    faithful (whether parsing the text gives back its source)."""
    source = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    only = F.array(F.struct("role", "text"))
    # A text that doesn't survive the round trip alone is escaped.
    plain = source.withColumn("safe", parse_turns(render_turn(F.col("role"), F.col("text"))) == only)
    content = F.when(F.col("safe"), F.col("text")).otherwise(escape(F.col("text")))
    turns = plain.withColumn("content", content)
    loss = F.when(F.col("role") == "assistant", F.char_length("content"))
    turns = turns.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            render_turn(F.col("role"), F.col("content")).alias("rendered"),
            (F.char_length(F.url_encode("role")) + 7).alias("start"),
            loss.alias("length"),
            F.xxhash64("role", "text").alias("source"),
        ).alias("part"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    mask = F.transform("parts", lambda part, i: F.struct(i.alias("turn"), part["start"].alias("start"), part["length"].alias("length")))
    chats = chats.select(
        "conv_id",
        F.size("parts").cast("long").alias("n_turns"),
        F.array_join("parts.rendered", "").alias("chat"),
        F.filter(mask, lambda span: span["length"].isNotNull()).alias("loss_mask"),
        F.col("parts.source").alias("source"),
    )
    read = F.transform(parse_turns(F.col("chat")), lambda turn: F.xxhash64(turn["role"], turn["text"]))
    return chats.withColumn("faithful", read == F.col("source")).drop("source")


def masked_text(chat: Column, loss_mask: Column) -> Column:
    """The unescaped text under the loss mask, span after span."""
    parts = F.split(chat, _OPEN)
    spans = F.transform(loss_mask, lambda span: unescape(F.substring(parts[span["turn"]], span["start"] + 1, span["length"])))
    return F.array_join(spans, "")
