"""Reconstruct chat threads from messages that quote each other, using only native Spark operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    every,
    expr,
    first,
    format_string,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from larder.llm.quotations import strip_quotations, hash_passages
from larder.operators.lookup import lookup_join
from larder.operators.sliced_window import (
    HotKeyStats,
    SlicedWindow,
    aggregate_preceding,
    lag_struct,
    apply_sliced_window,
)
from larder.workspace import stage_as_parquet

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

# Composite message key. Both columns are structs, so their fields are compared null-safely.
_MESSAGE_KEY = ["conversation", "at"]


def format_chat_threads(
    messages: DataFrame, template: str = TURN_TEMPLATE, max_turns: int = 128
) -> DataFrame:
    """Group messages (``conv_id``, ``turn``, ``role``, ``text``) into reply threads.

    A quoted passage is linked to the latest earlier message in the conversation that contains it
    unquoted. A message's parent is the message it quotes at the shallowest level, with ties broken
    by greatest quoted length, then by recency. Without a link, the parent is the previous message.
    The first reply to a message continues its thread, and every other reply starts a new one.

    Every message appears once, with quotations stripped. The output columns are:

    - ``conv_id``, ``thread_id``, and ``part`` (zero-based), as threads are split at ``max_turns``;
    - ``replies_to``, the parent turn of the row's first message;
    - ``n_quote_links``, the number of messages in the row linked to their parent by a quotation;
    - ``messages`` (``turn``, ``role``, ``text``) in reply order;
    - ``chat``, the messages rendered with ``template``.

    A null text is treated as empty and a null role as ``unknown``. Null ids form one conversation.
    Null turns sort last, and equal turns are ordered by a hash of role and text. Rows are
    deduplicated. Other columns are ignored.
    """
    keyed = messages.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS is_unnumbered, turn, xxhash64(role, text) AS digest) AS at",
        f"coalesce(string(role), '{UNKNOWN_ROLE}') AS role",
        "string(text) AS text",
    )
    hashed = stage_as_parquet(
        keyed.select(*_MESSAGE_KEY, hash_passages(col("text")).alias("passages")),
        "passages",
    )
    conversation_stats = HotKeyStats.of(hashed, ["conversation"])
    turn_window = SlicedWindow.fit(hashed, conversation_stats, ["at"])
    positions = _resolve_thread_positions(
        _link_replies(hashed, turn_window), turn_window
    )

    message_col = struct(
        "at.turn", "role", strip_quotations(col("text")).alias("text")
    ).alias("message")
    position_col = struct("head", "depth", "replies_to", "is_linked").alias("place")
    partial_rows = keyed.select(*_MESSAGE_KEY, message_col).unionByName(
        positions.select(*_MESSAGE_KEY, position_col), allowMissingColumns=True
    )
    # Both aggregations share one shuffle, except for hot conversations, which are partitioned by
    # message and then by thread part to avoid skew.
    is_hot = conversation_stats.is_hot()
    regular_rows = partial_rows.filter(~is_hot).repartition("conversation")
    hot_rows = partial_rows.filter(is_hot)
    threads = _assemble_threads(regular_rows, max_turns).union(
        _assemble_threads(hot_rows, max_turns)
    )
    rendered_turns = transform(
        "messages", lambda m: format_string(template, m["role"], m["text"])
    )
    return threads.select(
        "conversation.conv_id",
        xxhash64("conversation", "head").alias("thread_id"),
        "part",
        "replies_to",
        "n_quote_links",
        "messages",
        concat_ws("", rendered_turns).alias("chat"),
    )


def _assemble_threads(partial_rows: DataFrame, max_turns: int) -> DataFrame:
    """Merge the ``message`` and ``place`` rows for each key, then aggregate by thread part."""
    return (
        partial_rows.groupBy(*_MESSAGE_KEY)
        .agg(
            *[
                first(column, ignorenulls=True).alias(column)
                for column in ("message", "place")
            ]
        )
        .select("conversation", "message", "place.*")
        .groupBy("conversation", "head", expr(f"depth DIV {max_turns} AS part"))
        .agg(
            expr("min_by(replies_to, depth) AS replies_to"),
            count_if("is_linked").alias("n_quote_links"),
            expr(
                "sort_array(collect_list(struct(depth, message))).message AS messages"
            ),
        )
    )


def _link_replies(hashed: DataFrame, turn_window: SlicedWindow) -> DataFrame:
    """Compute each message's ``number`` and ``parent``, and whether it quotes that parent.

    Quotations are matched to their sources with an as-of join, so a passage shared by many messages
    never explodes into pairs. Hot conversations and passages are split across tasks. A duplicate
    row scales the sizes of all its quotations equally, so their ranking is unchanged.
    """
    matched_passages = apply_sliced_window(
        hashed.select(*_MESSAGE_KEY, inline("passages")).withColumn(
            "is_own", col("level") == 0
        ),
        ["conversation", "hash"],
        ["at", "is_own", "level"],
        source=aggregate_preceding(F.max, when(col("is_own"), col("at"))),
    )
    quote_links = (
        matched_passages.filter("NOT is_own AND source IS NOT NULL")
        .groupBy(*_MESSAGE_KEY, "source", "level")
        .agg(expr("struct(-level AS nearness, sum(size) AS size, source) AS link"))
        .select(*_MESSAGE_KEY, "link")
    )
    best_links = (
        quote_links.unionByName(hashed.select(_MESSAGE_KEY), allowMissingColumns=True)
        .groupBy(*_MESSAGE_KEY)
        .agg(expr("max(link).source AS source"))
    )
    numbered = turn_window.apply(
        best_links, before=lag_struct("at"), number=aggregate_preceding(F.sum, lit(1))
    )
    replies = numbered.selectExpr(
        *_MESSAGE_KEY,
        "coalesce(number, 0) AS number",
        "coalesce(source, before.at) AS parent",
        "source IS NOT NULL AS is_linked",
        "before IS NULL OR (source != before.at) IS TRUE AS starts_run",
    )
    return stage_as_parquet(replies, "replies")


def _resolve_thread_positions(
    replies: DataFrame, turn_window: SlicedWindow
) -> DataFrame:
    """Compute each message's thread ``head`` and its ``depth`` within that thread.

    A window resolves runs of any length in which each message replies to the previous one.
    Only interleaved threads span multiple runs, which are merged by pointer doubling.
    """
    first_replies = (
        replies.filter("parent IS NOT NULL")
        .groupBy("conversation", "parent")
        .agg(
            F.min("number").alias("number"), every("starts_run").alias("is_interrupted")
        )
        .filter("is_interrupted")
        .selectExpr("conversation", "number", "parent AS continues")
    )
    run_start = when(col("starts_run"), struct("number", "at", "continues"))
    with_continuations = replies.join(first_replies, ["conversation", "number"], "left")
    with_runs = turn_window.apply(
        with_continuations, run=aggregate_preceding(F.max, run_start)
    )
    positions = with_runs.withColumn("run", coalesce(run_start, "run")).selectExpr(
        *_MESSAGE_KEY,
        "parent.turn AS replies_to",
        "is_linked",
        "coalesce(run.continues, run.at) AS head",
        "number - run.number + int(run.continues IS NOT NULL) AS depth",
        "run.continues IS NULL AS is_final",
    )
    while (
        not (positions := stage_as_parquet(positions, "places"))
        .filter("NOT is_final")
        .isEmpty()
    ):
        ancestors = positions.selectExpr(
            "conversation", "at AS head", "struct(head, depth, is_final) AS up"
        )
        with_ancestors = lookup_join(
            positions.filter("NOT is_final"), ancestors, ["conversation", "head"]
        )
        updates = {
            "head": col("up.head"),
            "depth": col("depth") + col("up.depth"),
            "is_final": col("up.is_final"),
        }
        positions = positions.filter("is_final").unionByName(
            with_ancestors.withColumns(updates).drop("up")
        )
    return positions
