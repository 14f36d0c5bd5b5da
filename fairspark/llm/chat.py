"""Chat formatting with Spark expressions.

Turns are sorted, adjacent turns of one role are merged into one message, and the messages are
concatenated into a training string:

    <|role|>user<|text|>Hello<|turn|>still me<|end|><|role|>assistant<|text|>Hi<|end|>

`<|turn|>` separates the turns of one message. Control strings inside roles and texts are
escaped reversibly: one backslash is added after the `<` of every `<|`, `<\\|`, `<\\\\|`, ..., so
no text can contain `<|`, and `parse_chats` gives back exactly what was formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, TURN, END = "<|role|>", "<|text|>", "<|turn|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _messages(turns: Column) -> Column:
    """Merges runs of turns of one role: an array of (role, texts)."""
    positions = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(positions, lambda i: (i == 0) | (turns[i]["role"] != turns[i - 1]["role"]))
    ends = F.concat(F.slice(starts, 2, F.size(turns)), F.array(F.size(turns)))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            turns[start]["role"].alias("role"),
            F.transform(F.slice(turns, start + 1, end - start), lambda x: x["text"]).alias("texts"),
        ),
    )


def format_chats(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One training string per conversation, and the character spans that count for the loss.

    Takes conv_id, turn, role and text; other columns are ignored. Returns conv_id, formatted, and
    loss_spans, an array of (start, end) in characters, end exclusive, which cover the text of
    each `loss_role` turn. Turns are ordered by turn, null first, then by role and text, so ties
    have a fixed order and repeated rows stay. A null role or text counts as empty. Rows with a
    null conv_id form one conversation.
    """
    turn = F.struct(
        "turn",
        escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", _messages(F.col("turns")).alias("messages"))
    parts = F.flatten(
        F.transform(
            "messages",
            lambda m: F.transform(
                m["texts"],
                lambda text, i: F.struct(
                    F.when(i == 0, F.concat(F.lit(ROLE), m["role"], F.lit(TEXT)))
                    .otherwise(F.lit(TURN))
                    .alias("before"),
                    text.alias("text"),
                    F.when(i == F.size(m["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("after"),
                    (m["role"] == escaped(F.lit(loss_role))).alias("loss"),
                ),
            ),
        )
    )
    chats = chats.select("conv_id", parts.alias("parts"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda x: F.concat(x["before"], x["text"], x["after"])), "").alias(
            "formatted"
        ),
        _loss_spans(F.col("parts")).alias("loss_spans"),
    )


def _loss_spans(parts: Column) -> Column:
    """Character ranges of the texts that count for the loss."""

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["before"])
        end = start + F.length(x["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + F.length(x["after"])).alias("at"),
            F.when(x["loss"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).cast("bigint").alias("at"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
    )
    return F.aggregate(parts, nothing, add, lambda seen: seen["spans"])


def parse_chats(formatted: Column) -> Column:
    """The turns behind a formatted string: an array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        halves = F.split(F.substring(message, len(ROLE) + 1, 1 << 30), r"<\|text\|>", 2)
        return F.transform(
            F.split(halves[1], r"<\|turn\|>"),
            lambda text: F.struct(unescaped(halves[0]).alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(messages, turns))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    texts = F.transform(
        loss_spans, lambda x: unescaped(F.substr(formatted, x["start"] + 1, x["end"] - x["start"]))
    )
    return F.array_join(texts, "")


def format_report(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from each training string."""
    chats = format_chats(conversations)
    turns = parse_chats(F.col("formatted"))
    loss = loss_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return chats.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
