"""Tests for list ranking, subtree sums and the prefix trie against reference implementations. Chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import size, split

from starcast.llm import euler_tour, list_ranking
from starcast.llm.euler_tour import compute_subtree_sums
from starcast.llm.list_ranking import rank_lists
from starcast.llm.prefix_trie import build_prefix_trie
from starcast.runtime import create_local_df
from tests.support.comparing import rows

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, size string, node string, high string"


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build a trie by inserting conversations sequentially and return the ``NODE_COLUMNS`` of each node."""
    children = {}
    conv_ids_by_node = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    parents = [None]
    depths = [0]
    sizes = [0]
    for conv_id in sorted(conversations):
        conv_ids_by_node[node := 0].append(conv_id)
        for turn in conversations[conv_id]:
            if (node, turn) not in children:
                children[node, turn] = len(parents)
                parents.append(node)
                depths.append(depths[node] + 1)
                sizes.append(len(turn[1].encode()))
            conv_ids_by_node[node := children[node, turn]].append(conv_id)
        terminal_conv_ids[node].append(conv_id)
    n_children = Counter(parents)
    n_leaves = Counter()
    saved_tokens = Counter()
    node_rows = []
    for node in sorted(conv_ids_by_node, reverse=True):
        conv_ids = conv_ids_by_node[node]
        parent = parents[node]
        n_leaves[node] += not n_children[node]
        saved_tokens[node] += (len(conv_ids) - 1) * sizes[node]
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
        digest = hashlib.sha256(
            ",".join(map(str, terminal_conv_ids[node])).encode()
        ).hexdigest()
        parent_conv_id = None if parent is None else conv_ids_by_node[parent][0]
        node_rows.append(
            (
                conv_ids[0],
                depths[node],
                parent_conv_id,
                len(conv_ids),
                n_children[node],
                n_leaves[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(node_rows)


def group_ordered_turns(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    cleaned_turns = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
        if conv_id is not None
    ]
    cleaned_turns.sort(
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[2],
            hashlib.sha256(row[3].encode()).digest(),
        )
    )
    conversations = defaultdict(list)
    for conv_id, _, role, text in cleaned_turns:
        conversations[conv_id].append((role, text))
    return conversations


def make_turns_df(spark, turns):
    return create_local_df(
        spark, [(*row, "a", "b", None, "c") for row in turns], TURNS_SCHEMA
    )


def test_ranks_shuffled_lists_over_multiple_iterations(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "ITEMS_PER_TASK", 150)
    monkeypatch.setattr(list_ranking, "JOINS_PER_PLAN", 3)
    items = random.Random(1).sample(range(-(10**6), 10**6), 3000)
    lists = items[:1], items[1:3], items[3:500], items[500:]
    links = sorted(
        link for sublist in lists for link in zip(sublist, [*sublist[1:], None])
    )
    ranks_df = rank_lists(
        create_local_df(spark, links, "item bigint, successor bigint")
    )
    assert rows(ranks_df) == sorted(
        (item, sublist[0], rank)
        for sublist in lists
        for rank, item in enumerate(sublist)
    )


def test_rank_lists_raises_on_cycle(spark):
    with pytest.raises(PythonException, match="cycle"):
        rank_lists(
            create_local_df(spark, [(1, 2), (2, 1)], "item bigint, successor bigint")
        )


def test_subtree_sums_for_star_chain_random_and_single_node_trees(spark, monkeypatch):
    monkeypatch.setattr(euler_tour, "ARCS_PER_BUCKET", 50)
    rng = random.Random(2)
    parents = [
        None,
        *[0] * 199,
        None,
        *range(200, 399),
        None,
        *(rng.randint(400, 400 + n) for n in range(199)),
        None,
    ]
    weights = [rng.randint(-9, 9) for _ in parents]
    n_children = Counter(parents)
    subtree_sums = Counter(dict(enumerate(weights)))
    n_leaves = Counter()
    for node in reversed(range(len(parents))):
        n_leaves[node] += not n_children[node]
        n_leaves[parents[node]] += n_leaves[node]
        subtree_sums[parents[node]] += subtree_sums[node]
    nodes_df = create_local_df(
        spark,
        zip(range(601), parents, weights),
        "node bigint, parent bigint, weight bigint",
    )
    expected = [
        (node, n_children[node], n_leaves[node], subtree_sums[node])
        for node in range(601)
    ]
    assert rows(compute_subtree_sums(nodes_df, ["weight"])) == expected


def test_trie_matches_reference_for_common_long_and_edge_case_conversations(spark):
    rng, turns = random.Random(3), []
    for conv_id in range(-300, 900):
        texts = (
            ["hi", "hello"]
            if conv_id % 3 == 0
            else rng.choices(["hi", "hello", "né 🙂", ""], k=rng.randint(1, 5))
        )
        turns += [
            (conv_id, 10 * turn, "ab"[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    turns += [
        (conv_id, turn, "a", str(turn % 7))
        for conv_id in (1000, 1001)
        for turn in range(conv_id + 500)
    ]
    turns += [
        (2000, None, None, None),
        (2000, -1, "a", "x" * 300_000),
        (2001, 5, "", ""),
        (None, 0, "a", "hi"),
    ]
    turns += [
        (2002, 1, "a", "hi"),
        (2002, 1, "a", "hi"),
        (2002, 1, "a", "tied"),
        (2002, 1, "b", "hi"),
    ]
    turns += [
        (2003, 0, "ah", "i"),
        (2004, 0, "b", "hello"),
        (2004, 1, "a", "hi"),
        (2**63 - 1, 0, "a", "hi"),
    ]
    rng.shuffle(turns)
    trie = build_prefix_trie(
        make_turns_df(spark, turns),
        create_local_df(spark, [(5000,), (0,), (None,)], "conv_id bigint"),
    )
    assert rows(
        trie.with_ending_digests().select(*NODE_COLUMNS)
    ) == build_reference_trie(group_ordered_turns(turns) | {5000: []})


def test_saved_tokens_use_custom_size_expression(spark):
    turns_df = make_turns_df(
        spark, [(conv_id, 0, "user", "one two three") for conv_id in range(3)]
    )
    trie = build_prefix_trie(turns_df, size=size(split("text", " ")))
    assert rows(trie.nodes.select("depth", "saved_tokens")) == [(0, 6), (1, 6)]


def test_empty_input_produces_no_nodes(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).with_ending_digests().isEmpty()
