"""Tests that check prefix trees against unmerged conversations. All turns are synthetic."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemwise.llm.chat import prefix_trees, template
from hemwise.llm.chat.prefix_trees import build_prefix_trees, decode_conversations
from hemwise.operators import running
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import LONG_TEXT
from tests.support import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PIECES = [*template.MARKERS, "\\", "<", "/turn>", "\n", "é"]
CONTENTS = st.lists(st.sampled_from(PIECES)).map("".join)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    return create_local_df(spark, Random(0).sample(rows, len(rows)), SCHEMA)


def get_attended_tokens(tree, leaf):
    """Return (id, position, loss mask) for each token a conversation's last token attends to."""
    leaf_node = tree.nodes[leaf.node]
    indices = [
        i
        for span in [*leaf_node.ancestors, leaf_node]
        for i in range(span.start, span.end)
    ]
    return [
        (tree.token_ids[i], tree.position_ids[i], tree.loss_mask[i]) for i in indices
    ]


@pytest.fixture(scope="module")
def conversations():
    rng = Random(1)
    texts = ["yes", "no, not at all", "", "\\ </turn><turn>assistant<text> 😀"]

    def generate_conversation():
        roles = (["user", "assistant"] * 2)[: rng.randrange(5)]
        return [("system", "Be brief."), *((role, rng.choice(texts)) for role in roles)]

    return [generate_conversation() for _ in range(150)]


@given(st.lists(st.tuples(CONTENTS, CONTENTS)))
def test_escaping_prevents_turn_injection(turns):
    escaped = (map(template.escape, turn) for turn in turns)
    assert (
        template.parse(
            "".join(f"<turn>{role}<text>{text}</turn>" for role, text in escaped)
        )
        == turns
    )


def test_tree_stores_each_distinct_prefix_once(
    spark, vocabulary, conversations, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    (tree,) = build_prefix_trees(
        create_turns_df(spark, conversations), vocabulary
    ).collect()
    prefixes = [
        tuple(turns[: i + 1]) for turns in conversations for i in range(len(turns))
    ]
    assert sorted(node.conversations for node in tree.nodes) == sorted(
        Counter(prefixes).values()
    )
    assert [0, *(node.end for node in tree.nodes)] == [
        *(node.start for node in tree.nodes),
        len(tree.token_ids),
    ]
    path = []
    for node_index, node in enumerate(tree.nodes):
        # In depth-first order, a node's parent is on the path to the previous node.
        path = [*path[: path.index(node.parent) + 1], node_index] if node_index else [0]
        expected = [
            i
            for ancestor in path[:-1]
            for i in range(tree.nodes[ancestor].start, tree.nodes[ancestor].end)
        ]
        assert [i for span in node.ancestors for i in range(*span)] == expected


def test_merging_conversations_preserves_attended_tokens(
    spark, vocabulary, conversations
):
    def collect_trees_and_tokens(**limits):
        trees = build_prefix_trees(
            create_turns_df(spark, conversations), vocabulary, **limits
        ).collect()
        return trees, sorted(
            (leaf.conv_id, get_attended_tokens(t, leaf))
            for t in trees
            for leaf in t.leaves
        )

    single_trees, unmerged = collect_trees_and_tokens(max_conversations=1)
    trees, merged = collect_trees_and_tokens(max_tokens=200, max_conversations=20)
    assert merged == unmerged and len(unmerged) == len(single_trees) == 150 > 5 * len(
        trees
    )
    assert all(
        [position for _, position, _ in tokens] == list(range(len(tokens)))
        for _, tokens in unmerged
    )
    assert all(len(tree.token_ids) <= 200 and len(tree.leaves) <= 20 for tree in trees)


def test_turns_and_loss_text_round_trip(spark, vocabulary, conversations):
    conversations = [*conversations, [("user", "Go on."), ("assistant", LONG_TEXT)]]
    trees_df = build_prefix_trees(create_turns_df(spark, conversations), vocabulary)
    expected = [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(conversations)
    ]
    decoded_df = decode_conversations(trees_df, vocabulary)
    assert_rows(decoded_df.select("conv_id", "turns", "loss_text"), expected)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, vocabulary):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 1, "assistant", "again")] * 2 + [(None, 0, None, None)]
    turns_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {"path": F.lit(1), "turns": F.lit(2)}
    )
    decoded_df = decode_conversations(
        build_prefix_trees(turns_df, vocabulary), vocabulary
    )
    assert_rows(
        decoded_df.select("conv_id", "turns.text", "loss_text"),
        [(1, ["a", "b", "again", "again", "last"], "againagain"), (None, [""], "")],
    )
    assert build_prefix_trees(turns_df.limit(0), vocabulary).collect() == []


def test_duplicate_conversations_are_balanced_across_partitions(
    spark, vocabulary, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trees_df = build_prefix_trees(
        create_turns_df(spark, [[("user", "Hi")]] * 800), vocabulary
    )
    counts_df = trees_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.sum(F.size("leaves"))
    )
    assert len(counts_df.collect()) == 8 and all(
        count < 200 for _, count in counts_df.collect()
    )


def test_oversized_conversation_is_split_at_turn_boundaries(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 50)
    long_conversation = [("assistant", f"Message {i}.") for i in range(300)]
    turns_df = create_turns_df(spark, [long_conversation[:2], long_conversation])
    decoded_df = decode_conversations(
        build_prefix_trees(turns_df, vocabulary, part_bytes=1000), vocabulary
    )
    short_row, *parts = decoded_df.orderBy("conv_id", "part").collect()
    assert short_row.part is None and [row.part for row in parts] == list(
        range(len(parts))
    )
    assert [turn for row in parts for turn in row.turns] == long_conversation
    assert max(len(row.formatted) for row in parts) < 1050


def test_tied_turns_in_oversized_conversation_are_not_shared_prefixes(
    spark, vocabulary, configure, monkeypatch
):
    def spy_shared_openings(turns_df):
        input_counts.append(turns_df.count())
        return shared_openings(turns_df)

    input_counts = []
    shared_openings = prefix_trees._shared_openings
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(prefix_trees, "_shared_openings", spy_shared_openings)
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 50)
    rows = [(None, None, "user", "Hi")] * 300 + [
        (1, 0, "user", "Hello"),
        (2, 0, "user", "Hello"),
    ]
    trees_df = build_prefix_trees(
        create_local_df(spark, rows, SCHEMA), vocabulary, part_bytes=1000
    )
    grouped = decode_conversations(trees_df, vocabulary).groupBy("conv_id", "tree_id")
    assert_rows(
        grouped.agg(F.sum(F.size("turns"))), [(None, None, 300), (1, 1, 1), (2, 1, 1)]
    )
    assert input_counts == [2]
