"""Conversations as training text, with a mask of what the model is to learn.

The turns of a conversation are collected into an array of structs and sorted;
adjacent turns of one role are merged by an array aggregation; what is left is
concatenated. A merged block has one header, and its texts stay apart:

    <|turn|>user<|says|>first question<|also|>second question<|end|>
    <|turn|>assistant<|says|>answer<|end|>

Control strings inside roles and texts get a backslash, ``<\\|end|>`` for
``<|end|>``, and those that have backslashes already get one more. So a text
can't open or close a turn, all other characters stay as they are, and
``read_turns`` gives back exactly what went in. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, ALSO, END = "<|turn|>", "<|says|>", "<|also|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
_CONTROL = r"\|(?:turn|says|also|end)\|>"


def escaped(text: Column) -> Column:
    """The text with its control strings defused."""
    return F.regexp_replace(text, rf"<(\\*{_CONTROL})", r"<\\$1")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"<\\(\\*{_CONTROL})", "<$1")


def _merged(turns: Column) -> Column:
    """Blocks of adjacent turns of one role, each with the array of their texts."""
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        block = lambda texts: F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))
        text = F.array(turn["text"])
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(blocks, 1, F.size(blocks) - 1), block(F.concat(last["texts"], text)))
                      ).otherwise(F.concat(blocks, block(text)))

    return F.aggregate(turns, none, add)


def _pieces(blocks: Column) -> Column:
    """The output in pieces: every text, and the markers before and after it."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))

    def of_block(block: Column) -> Column:
        header = F.concat(F.lit(TURN), block["role"], F.lit(SAYS))
        texts = F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, header).otherwise(F.lit(ALSO)), F.lit(False)),
            piece(text, block["role"] == LEARNED_ROLE)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    return F.flatten(F.transform(blocks, of_block))


def _learned_spans(pieces: Column) -> Column:
    """Where the learned pieces lie in the concatenation, in characters from 0."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(seen: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(seen["at"].alias("start"), length.alias("length")))
        return F.struct((seen["at"] + length).alias("at"),
                        F.when(piece["learned"], F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(pieces, start, add, lambda seen: seen["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``formatted`` and ``loss_spans``, the places
    (``start`` from 0, ``length``, in characters) of the assistant's texts.
    Turns come in order of ``turn``, nulls first, then by role and text; a null
    role or text counts as empty. Repeated rows stay. Rows without ``conv_id``
    make one conversation. An empty table gives an empty result. A whole
    conversation becomes one value, so it must fit in one (2 GB in Spark).
    """
    clean = lambda name: escaped(F.coalesce(name, F.lit(""))).alias(name)
    collected = (turns.select("conv_id", F.struct("turn", clean("role"), clean("text")).alias("row"))
                 .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")))
    return (collected.select("conv_id", _pieces(_merged(F.col("turns"))).alias("pieces"))
            .select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                    _learned_spans(F.col("pieces")).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, in order: an array of ``role`` and ``text``."""
    quoted = lambda marker: marker.replace("|", r"\|")
    blocks = F.split(formatted, quoted(END))

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(TURN) + 1)), SAYS, 1)
        texts = F.split(F.substr(block, F.length(role) + len(TURN) + len(SAYS) + 1), quoted(ALSO))
        return F.transform(texts, lambda text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the mask, as they were before formatting."""
    return F.transform(loss_spans, lambda span: unescaped(
        F.substr(formatted, span["start"] + 1, span["length"])))


def format_digests(turns: DataFrame) -> DataFrame:
    """Counts and hashes of each conversation, all read back from its formatted text.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256``, over role and text of
    every turn, each followed by a line feed; ``loss_chars`` and ``loss_sha256``,
    over the texts under the mask; and ``formatted_chars``. Two versions of a
    dataset that agree here train a model on the same text.
    """
    told = format_conversations(turns).select(
        "conv_id", F.length("formatted").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
