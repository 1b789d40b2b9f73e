"""Test quote-based threading against hand-computed results. All messages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from larder.llm.chat_threads import format_chat_threads
from larder.llm.queries import format_conversations
from larder.sources.tables import read_table
from larder.workspace import create_small_dataframe
from tests.llm.corpus import generate_prose, collect_records
from tests.support import assert_rows_equal

MESSAGE_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
LONG_TEXT = generate_prose(30_000, 1)
CONVERSATIONS = {
    1: [
        "Which flour should I use\nfor flat bread?\n\nThanks!",
        "On Monday, Kim wrote:\r\n> Which flour should\r\n> I use for FLAT bread\r\n\r\nRye works.",
        "Sam wrote:\n> Kim wrote:\n> > Which flour should I use\n> Rye works.\nToo dense.",
        "Spelt.\n\n>for flat bread?\n\nOr wheat, if 3 > 2.",
        ">> Rye works.\n> Too dense.\nSift it.",
    ],
    2: [
        "Yes.",
        "Yes.",
        "Hm.",
        "> Yes.\nGood.",
        "> Rye works.\n> Later.\nWho?",
        "Later.",
    ],
    3: [LONG_TEXT, "Short.", "> " + LONG_TEXT.replace("\n", "\n> ")],
}
EDGE_CASE_ROWS = [
    (None, None, "user", "Last."),
    *[(None, 1, None, None)] * 2,
    (None, 2, "user", "Tie."),
    (None, 2, "assistant", "Tie."),
]


def get_thread_structure(thread):
    turns = [message["turn"] for message in thread["messages"]]
    return turns, thread["replies_to"], thread["n_quote_links"]


@pytest.fixture(scope="module")
def threads(spark):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in CONVERSATIONS.items()
        for turn, text in enumerate(texts)
    ]
    messages_df = create_small_dataframe(
        spark, rows[::-1] + EDGE_CASE_ROWS, MESSAGE_SCHEMA
    )
    records = collect_records(
        format_chat_threads(messages_df.withColumns({"at": lit(1), "chat": lit(2)}))
    )
    return lambda conv_id: sorted(
        (t for t in records if t["conv_id"] == conv_id), key=get_thread_structure
    )


def test_replies_link_to_least_nested_quote(threads):
    assert [*map(get_thread_structure, threads(1))] == [
        ([0, 1, 2, 4], None, 3),
        ([3], 0, 1),
    ]


def test_strips_quotes_and_attributions(threads):
    main, branch = threads(1)
    assert [m["text"] for m in main["messages"][1:]] == [
        "Rye works.",
        "Too dense.",
        "Sift it.",
    ]
    assert (
        branch["chat"]
        == "<|im_start|>assistant\nSpelt.\n\nOr wheat, if 3 > 2.<|im_end|>\n"
    )


def test_quote_links_to_latest_preceding_source_in_same_conversation(threads):
    assert [*map(get_thread_structure, threads(2))] == [
        ([0, 1, 2], None, 0),
        ([3, 4, 5], 1, 1),
    ]


def test_links_fully_quoted_long_message(threads):
    main, branch = threads(3)
    assert main["messages"][0]["text"] == LONG_TEXT
    assert (get_thread_structure(branch), branch["messages"][0]["text"]) == (
        ([2], 0, 1),
        "",
    )


def test_handles_nulls_ties_and_duplicates(threads):
    (thread,) = threads(None)
    assert get_thread_structure(thread) == ([1, 2, 2, None], None, 0)
    assert thread["messages"][0] == {"turn": 1, "role": "unknown", "text": ""}


def test_splits_long_conversation_at_max_turns(spark):
    messages_df = create_small_dataframe(
        spark, [(0, turn, "user", "> Hi\nHi") for turn in range(100)], MESSAGE_SCHEMA
    )
    parts = collect_records(format_chat_threads(messages_df, max_turns=40).sort("part"))
    assert [*map(get_thread_structure, parts)] == [
        (list(range(40)), None, 39),
        (list(range(40, 80)), 39, 40),
        (list(range(80, 100)), 79, 20),
    ]
    assert len({part["thread_id"] for part in parts}) == 1


def test_separates_interleaved_threads_in_skewed_and_small_conversations(spark):
    def make_text(turn):
        quote = f"> Point {max(turn - 3, 0)}.\n" if turn and turn % 2 == 0 else ""
        return f"{quote}Point {turn}."

    turn_counts = {0: 120, 1: 8}
    rows = [
        (conv_id, t, "user", make_text(t))
        for conv_id, n in turn_counts.items()
        for t in range(n)
    ]
    actual = collect_records(
        format_chat_threads(
            create_small_dataframe(spark, rows + rows[::3], MESSAGE_SCHEMA)
        )
    )
    for conv_id, n_turns in turn_counts.items():
        first, second = (
            [t for t in range(n_turns) if t // 2 % 2 == parity] for parity in (0, 1)
        )
        expected = [(first, None, n_turns // 4 - 1), (second, 0, n_turns // 4)]
        assert (
            sorted(get_thread_structure(t) for t in actual if t["conv_id"] == conv_id)
            == expected
        )


def test_shuffles_once_without_skew(spark):
    messages_df = create_small_dataframe(
        spark, [(n, 0, "user", "Hi") for n in range(20)], MESSAGE_SCHEMA
    )
    plan = (
        format_chat_threads(messages_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        collect_records(
            format_chat_threads(create_small_dataframe(spark, [], MESSAGE_SCHEMA))
        )
        == []
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, data_dir):
    actual_df = format_conversations(spark, data_dir).selectExpr(
        "conv_id", "posexplode(messages)"
    )
    source_df = read_table(spark, data_dir, "conversations")
    assert_rows_equal(
        actual_df.select("conv_id", "pos", "col.role", "col.text"), source_df
    )
