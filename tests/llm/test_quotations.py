"""Test that quotes are parsed, linked to their source messages and removed. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pytest

from cabledger.llm.quotations import (
    parse_quote_levels,
    thread_conversations,
    without_quotes,
)
from cabledger.llm.reply_order import depth_first_order
from cabledger.sources.tables import create_small_df, read_raw_table
from tests.compare import collect_sorted
from tests.llm.corpus import generate_prose, with_conflicting_columns


def make_messages_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def test_quote_levels_ignore_spacing_between_markers():
    assert [
        level
        for level, _ in parse_quote_levels(
            ">>> a\n> > b\n >c\nd > e\n    > indented code"
        )
    ] == [3, 2, 1, 0, 0]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        (
            "On Monday, A. wrote:\n\n> B. wrote:\n>> one\n> two\n\nFirst.\n> three\nSecond.",
            "First.\nSecond.",
        ),
        ("> only a quote", ""),
        ("> why?\n```\n>>> 1 + 1\n```", "```\n>>> 1 + 1\n```"),
        ("She wrote:\na poem\n\n", "She wrote:\na poem\n\n"),
        ("", ""),
        (None, None),
    ],
)
def test_removes_only_quotes_and_attributions(text, own):
    assert without_quotes(text) == own


def test_threads_replies_under_quoted_messages(spark):
    texts = [
        "Which tea is best? I like it strong.",
        "Is the shop open?",
        "> WHICH tea\n> is best?\nAssam, surely.",
        "> Is the shop open?\nUntil six.",
        "> > Which tea is best? I like it strong.\n> Assam, surely.\nThanks!",
        "> I like it strong.\nThen brew it longer.",
        "> Said later.\n> Said elsewhere.\nNobody said so.",
        "Said later.\nIs the shop open?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (0, 0, "user", "Said elsewhere.")
    ]
    threaded_df = thread_conversations(make_messages_df(spark, rows)).filter(
        "conv_id = 1"
    )
    assert collect_sorted(
        threaded_df, "position", "turn", "depth", "reply_to", "quoted_turns", "text"
    ) == [
        (0, 0, 0, None, [], texts[0]),
        (1, 2, 1, 0, [0], "Assam, surely."),
        (2, 4, 2, 2, [0, 2], "Thanks!"),
        (3, 5, 1, 0, [0], "Then brew it longer."),
        (4, 1, 0, None, [], texts[1]),
        (5, 3, 1, 1, [1], "Until six."),
        (6, 6, 0, None, [], "Nobody said so."),
        (7, 7, 0, None, [], texts[7]),
    ]


def test_depth_first_order_of_deep_and_wide_trees_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (1, id_, rng.choice([None, 0, id_ - 1, id_ - 1, rng.randrange(id_)]))
        for id_ in range(1, 150)
    ]
    rows += [
        (1, 0, None),
        (None, 150, None),
        *((None, id_, id_ - 1) for id_ in range(151, 400)),
    ]
    replies, expected = defaultdict(list), []
    for conv_id, id_, parent in sorted(rows, key=lambda row: -row[1]):
        replies[conv_id, parent].append(id_)
    for conv_id in (1, None):
        stack = [(id_, 0) for id_ in replies[conv_id, None]]
        conv_offset = len(expected)
        while stack:
            id_, depth = stack.pop()
            expected.append((id_, len(expected) - conv_offset, depth))
            stack += [(reply, depth + 1) for reply in replies[conv_id, id_]]
    tree_df = create_small_df(spark, rows, "conv_id bigint, id bigint, parent bigint")
    assert collect_sorted(depth_first_order(tree_df, block_ids=32)) == sorted(expected)


def test_handles_nulls_duplicates_ties_long_texts_column_collisions_and_empty_input(
    spark,
):
    long_text = generate_prose(1, 100_000)
    rows = [
        (None, 1, None, long_text),
        (None, 1, None, long_text),
        (None, None, "user", "> " + long_text.replace("\n", "\n> ") + "\nYes."),
    ]
    rows += [(None, 2, "user", None), (2, 0, "user", ""), (2, 0, "assistant", "")]
    threaded_df = thread_conversations(
        with_conflicting_columns(make_messages_df(spark, rows), "id", "key", "position")
    )
    assert collect_sorted(threaded_df, "conv_id", "position", "turn", "text") == [
        (None, 0, 1, long_text),
        (None, 1, None, "Yes."),
        (None, 2, 2, None),
        (2, 0, 0, ""),
        (2, 1, 0, ""),
    ]
    assert thread_conversations(make_messages_df(spark, [])).collect() == []


def test_conversations_without_quotes_preserve_turn_order(spark, sample_base):
    conversations_df = read_raw_table(spark, sample_base, "conversations")
    assert collect_sorted(
        thread_conversations(conversations_df), "conv_id", "position", "role", "text"
    ) == collect_sorted(conversations_df)
