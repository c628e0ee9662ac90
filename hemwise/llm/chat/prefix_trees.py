"""Merge conversations into prefix trees so that a model computes shared prefixes only once.

Sorting conversations by their turns yields the depth-first order of their prefix tree. Those that
share a first turn are therefore range-partitioned, which also splits a hot system prompt across
tasks. The rest are not repartitioned. Each task streams its rows and builds one tree at a time.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import map_records, valid_text
from hemwise.llm.chat import template
from hemwise.llm.kernels.segments import chunk_by_cost
from hemwise.llm.kernels.tokenizer import Tokenizer, Vocabulary
from hemwise.operators.joins import lookup_narrow
from hemwise.operators.ranking import filter_by_dense_rank
from hemwise.operators.running import (
    find_hot_keys,
    has_hot_key,
    sum_before,
    with_running_aggregates,
)
from hemwise.sources.scratch import materialize

_TREE_SCHEMA = """
    tree_id bigint, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, conversations: int,
        ancestors: array<struct<start: int, end: int>>
    >>,
    leaves array<struct<conv_id: bigint, part: bigint, node: int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id bigint, part bigint, tree_id bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""
_ENCODE_CHUNK_BYTES = 2**21
_MARKER_BYTES = len("".join(template.MARKERS))

# (conversation id, part number)
_ConversationKey = tuple[int | None, int | None]


def build_prefix_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_tokens: int = 8192,
    max_conversations: int = 256,
    part_bytes: int = 2**22,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids`` holds each distinct turn once, in depth-first order. ``position_ids`` gives each
    token's position in its conversation, and ``loss_mask`` marks the text tokens of ``loss_roles``.
    ``nodes`` holds each turn's token interval, its ``parent``, the number of ``conversations`` that
    contain it (to be used as its loss weight), and the intervals of its ``ancestors``. A token
    attends to those intervals and causally to its own turn. ``leaves`` identifies the last node of
    each conversation, and ``tree_id`` is the id of the first conversation.

    A tree ends at ``max_tokens``, at ``max_conversations`` or at a partition boundary, and the next
    tree repeats the shared turns. A conversation over ``max_tokens`` gets its own tree. Only those
    over ``part_bytes`` are split, at turn boundaries, into independent parts. ``part`` numbers
    these in ascending order and is null for an unsplit conversation.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn``, nulls last,
    with ties broken by role and text. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields no trees.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for key, conv_turns in _encode_conversations(
            batches, Tokenizer(vocabulary, template.MARKERS), loss_roles
        ):
            if tree.leaves and not tree.takes(
                conv_turns, max_tokens, max_conversations
            ):
                yield tree.record()
                tree = _PrefixTree()
            tree.add(key, conv_turns)
        yield tree.record()

    turns = _select_sort_columns(turns)
    hot_keys = find_hot_keys(turns, ["conv_id"])
    conversations = _group_conversations(turns, part_bytes, hot_keys)
    # Skip hot conversations: they fill trees on their own, and any number of turns may tie for first.
    shared_openings = _shared_openings(turns.where(~has_hot_key(["conv_id"], hot_keys)))
    unmatched, matched = (
        lookup_narrow(conversations, shared_openings, ["opening"], how)
        for how in ("left_anti", "left_semi")
    )
    sort_columns = "path", "conv_id", "part"
    partitioned = matched.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return map_records(unmatched.unionByName(partitioned), build_trees, _TREE_SCHEMA)


def decode_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each conversation from the tokens that its last token attends to.

    ``formatted`` is the decoded text, ``turns`` is that text parsed with the chat template, and
    ``loss_text`` is the unescaped text of the tokens selected by the loss mask.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = Tokenizer(vocabulary, template.MARKERS)
        for batch in batches:
            for tree in batch.to_struct_array():
                yield from _decode_tree(tree, tokenizer)

    projected = trees.select("tree_id", "token_ids", "loss_mask", "nodes", "leaves")
    return map_records(projected, decode_batches, _CONVERSATION_SCHEMA)


class _Turn(NamedTuple):
    content: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Node:
    turn: _Turn
    number: int
    start: int
    position: int = 0
    parent: int | None = None
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.token_ids)

    def child(self, turn: _Turn, number: int, start: int) -> "_Node":
        """Create a child node for the next turn, merging adjacent ancestor intervals."""
        intervals = [*self.ancestors, (self.start, self.end)]
        if self.ancestors and self.ancestors[-1][1] == self.start:
            intervals[-2:] = [(self.ancestors[-1][0], self.end)]
        return _Node(
            turn,
            number,
            start,
            self.position + self.end - self.start,
            self.number,
            intervals,
        )


@dataclass
class _PrefixTree:
    """Tree builder. A new conversation can only branch off ``path``, which ends at the latest turn."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    leaves: list[tuple] = field(default_factory=list)

    def takes(
        self, turns: list[_Turn], max_tokens: int, max_conversations: int
    ) -> bool:
        prefix_length = self._shared_turns(turns)
        added_tokens = sum(len(turn.token_ids) for turn in turns[prefix_length:])
        has_capacity = (
            not added_tokens or self.nodes[-1].end + added_tokens <= max_tokens
        )
        return (
            prefix_length > 0 and has_capacity and len(self.leaves) < max_conversations
        )

    def add(self, name: _ConversationKey, turns: list[_Turn]) -> None:
        del self.path[self._shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            if self.path:
                node = self.path[-1].child(turn, len(self.nodes), self.nodes[-1].end)
            else:
                node = _Node(turn, number=0, start=0)
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.conversations += 1
        self.leaves.append((*name, self.path[-1].number))

    def record(self) -> dict:
        nodes = self.nodes
        positions = [node.position + np.arange(node.end - node.start) for node in nodes]
        return {
            "tree_id": self.leaves[0][0],
            "token_ids": np.concatenate([node.turn.token_ids for node in nodes]),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.concatenate([node.turn.loss_mask for node in nodes]),
            "nodes": [
                (n.start, n.end, n.parent, n.conversations, n.ancestors) for n in nodes
            ],
            "leaves": self.leaves,
        }

    def _shared_turns(self, turns: list[_Turn]) -> int:
        pairs = zip(self.path, turns, strict=False)
        return [
            *(node.turn.content == turn.content for node, turn in pairs),
            False,
        ].index(False)


def _select_sort_columns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, followed by the columns that order turns within a conversation."""
    role, text = (
        F.coalesce(valid_text(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    return turns.select(
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        role,
        text,
    )


def _shared_openings(turns: DataFrame) -> DataFrame:
    """Return the hashes of turns that have the lowest turn number in more than one conversation."""
    sort_key = F.struct("is_unnumbered", "turn")
    turn_hash = F.xxhash64("role", "text")
    hashed_turns = turns.select(
        "conv_id", sort_key.alias("place"), turn_hash.alias("opening")
    )
    counts = (
        filter_by_dense_rank(hashed_turns, ["conv_id"], "place", 1)
        .groupBy("opening")
        .count()
    )
    return materialize(counts.where(F.col("count") > 1).select("opening"))


def _group_conversations(
    turns: DataFrame, part_bytes: int, hot_keys: dict[int, int]
) -> DataFrame:
    """Aggregate each conversation part into sorted ``turns``, ``bytes`` and a ``path`` of hashes."""
    key, *sort_columns = turns.columns
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES
    with_offsets = with_running_aggregates(
        turns, [key], sort_columns, {"before": sum_before(turn_bytes)}, hot_keys
    )
    grouped = with_offsets.groupBy(
        key, F.floor(F.col("before") / part_bytes).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns"),
        F.sum(turn_bytes).alias("bytes"),
    )
    part = F.when((F.col("part") > 0) | (F.col("bytes") >= part_bytes), F.col("part"))
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    return grouped.withColumns({"part": part, "path": path, "opening": path[0]})


def _encode_conversations(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, loss_roles: Collection[str]
) -> Iterator[tuple[_ConversationKey, list[_Turn]]]:
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in chunk_by_cost(batch["bytes"].to_numpy(), _ENCODE_CHUNK_BYTES)
        ):
            encoded = _encode_turns(chunk["turns"].flatten(), tokenizer, loss_roles)
            columns = chunk["conv_id"], chunk["part"], chunk["turns"].value_lengths()
            for conv_id, part, turn_count in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                yield (conv_id, part), list(islice(encoded, turn_count))


def _encode_turns(
    turns: pa.StructArray, tokenizer: Tokenizer, loss_roles: Collection[str]
) -> Iterator[_Turn]:
    contents = list(
        zip(turns.field("role").tolist(), turns.field("text").tolist(), strict=True)
    )
    escaped = [template.escape(part) for content in contents for part in content]
    tokens, offsets = tokenizer.encode(pa.array(escaped, pa.large_string()))
    parts = np.split(tokens, offsets[1:-1])
    open_marker, text_marker, close_marker = (
        [tokenizer.marker_ids[marker]] for marker in template.MARKERS
    )
    for content, role, text in zip(contents, parts[::2], parts[1::2], strict=True):
        token_ids = np.concatenate(
            [open_marker, role, text_marker, text, close_marker], dtype=np.int32
        )
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[-1 - len(text) : -1] = content[0] in loss_roles
        yield _Turn(content, token_ids, loss_mask)


def _decode_tree(tree: pa.StructScalar, tokenizer: Tokenizer) -> Iterator[dict]:
    tokens = np.asarray(tree["token_ids"].values)
    loss_mask = np.asarray(tree["loss_mask"].values)
    for leaf in tree["leaves"].as_py():
        last_node = tree["nodes"][leaf["node"]].as_py()
        intervals = [*last_node["ancestors"], last_node]
        indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        formatted = tokenizer.decode(tokens[indices])
        yield {
            "conv_id": leaf["conv_id"],
            "part": leaf["part"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_text": template.unescape(
                tokenizer.decode(tokens[indices[loss_mask[indices]]])
            ),
        }
