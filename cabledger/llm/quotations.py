"""Reconstruct conversation threads from quoted text and strip the quotes from each message."""

from __future__ import annotations

import re
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    max_by,
    md5,
    min_by,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from cabledger.llm.batches import make_row_udf
from cabledger.llm.groups import salted_group_join, with_global_row_number
from cabledger.llm.repeated_lines import normalise_words
from cabledger.llm.reply_order import depth_first_order
from cabledger.sources.workspace import checkpointed

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
_FENCE = re.compile(r" {0,3}(?:```|~~~)")
# Matches the attribution line before a quote, in English, German, French or Spanish.
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,200}:\s*"
)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) into reply order and strip their quotes.

    A quoted passage is attributed to the earliest message in the conversation that contains it unquoted.
    A message's parent is chosen by outermost quote level, then most words quoted, then latest message.
    ``position`` is the zero-based index in a depth-first traversal of the conversation. ``reply_to`` is
    the parent's turn, ``depth`` is the number of ancestors, and ``quoted_turns`` lists all quoted turns.
    Messages that quote no earlier message stay in turn order at depth 0.

    Identical rows are deduplicated. Null turns sort last and ties are broken by digest. Rows with a
    null ``conv_id`` form one conversation, and null text stays null. Other columns are ignored.
    """
    keyed = messages.select(
        "conv_id", "turn", "role", "text", _message_key().alias("key")
    )
    passages_udf = make_row_udf(
        _passages, "array<struct<digest: bigint, level: int, n_words: int>>"
    )
    message_keys = checkpointed(keyed.select("conv_id", "turn", "key").distinct())
    message_ids = with_global_row_number(
        message_keys, ["conv_id", asc_nulls_last("turn"), "key"], "id"
    )
    hashed = (
        keyed.select("key", passages_udf("text").alias("passages"))
        .dropDuplicates(["key"])
        .join(message_ids, "key")
    )
    passages = checkpointed(hashed.drop("key")).select(
        "conv_id", "id", "turn", inline("passages")
    )
    tree = checkpointed(message_ids.join(_find_parent_messages(passages), "id", "left"))
    threaded = tree.join(depth_first_order(tree), "id").withColumn(
        "quoted_turns", coalesce("quoted_turns", array())
    )
    unquoted_text = make_row_udf(without_quotes, "string")("text")
    unquoted_messages = keyed.select(
        "key", "role", unquoted_text.alias("text")
    ).dropDuplicates(["key"])
    return threaded.join(unquoted_messages, "key").select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "depth",
        "reply_to",
        "quoted_turns",
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's ">" nesting level and content, dropping attributions and treating fenced code as unquoted."""
    lines: list[tuple[int, str]] = []
    in_code = False
    for line in text.split("\n"):
        quote_prefix = "" if in_code else _QUOTE_MARKS.match(line)[0]
        in_code ^= bool(_FENCE.match(line))
        level = quote_prefix.count(">")
        for lookback in (1, 2) if level else ():
            if len(lines) >= lookback and lines[-lookback][1].strip():
                if lines[-lookback][0] < level and _ATTRIBUTION.fullmatch(
                    lines[-lookback][1]
                ):
                    del lines[-lookback:]
                break
        lines.append((level, line[len(quote_prefix) :]))
    return lines


def without_quotes(text: str | None) -> str | None:
    """Strip quoted lines and their attributions. Text without quotes is returned unchanged."""
    lines = parse_quote_levels(text or "")
    if not any(level for level, _ in lines):
        return text
    blocks = (
        "\n".join(line for _, line in block)
        for level, block in groupby(lines, itemgetter(0))
        if not level
    )
    return "\n".join(block.strip("\r\n") for block in blocks if block.strip())


def _passages(text: str | None) -> list[tuple[bytes, int, int]]:
    """Hash the lines (to match partial quotes) and sentences (to match rewrapped quotes) at each quote level."""
    unique_passages: dict[tuple[str, int], None] = {}
    lines = (
        (level, " ".join(normalise_words(line)))
        for level, line in parse_quote_levels(text or "")
    )
    for (level, has_text), group in groupby(
        lines, lambda line: (line[0], bool(line[1]))
    ):
        if has_text:
            paragraph = [line for _, line in group]
            unique_passages |= dict.fromkeys(
                (passage, level)
                for passage in paragraph + _SENTENCE_END.split(" ".join(paragraph))
            )
    return [
        (xxhash.xxh3_64_intdigest(passage.encode()) >> 1, level, passage.count(" ") + 1)
        for passage, level in unique_passages
    ]


def _find_parent_messages(passages: DataFrame) -> DataFrame:
    """Return ``parent``, ``reply_to`` and ``quoted_turns`` for each message ``id`` that quotes an earlier message."""
    keyed = passages.withColumn("passage", struct("conv_id", "digest"))
    is_quote = col("level") > 0
    passage_stats = keyed.groupBy("passage").agg(
        count_if(is_quote).alias("n_rows"),
        F.min(when(~is_quote, col("id"))).alias("original"),
        min_by("turn", when(~is_quote, col("id"))).alias("original_turn"),
    )
    quoted_passages = checkpointed(passage_stats.filter("n_rows > 0"))
    quotes = keyed.filter(is_quote).select("passage", "id", "level", "n_words")
    edges = salted_group_join(
        quotes,
        quoted_passages.drop("n_rows"),
        "passage",
        quoted_passages,
        spread_by="id",
    ).filter("original < id")
    weighted_edges = edges.groupBy("id", "original", "original_turn", "level").agg(
        F.sum("n_words").alias("n_words")
    )
    parent_priority = struct(-col("level"), "n_words", "original")
    return weighted_edges.groupBy("id").agg(
        max_by("original", parent_priority).alias("parent"),
        max_by("original_turn", parent_priority).alias("reply_to"),
        sort_array(collect_set("original_turn")).alias("quoted_turns"),
    )


def _message_key() -> Column:
    return unhex(md5(to_json(struct("conv_id", "turn", "role", md5("text")))))
