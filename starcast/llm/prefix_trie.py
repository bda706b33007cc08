"""A prefix trie over conversation turns, with the tokens saved by training on each shared prefix only once."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnotnull,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    unhex,
    xxhash64,
    zeroifnull,
)

from starcast.llm.corpus import even_join
from starcast.llm.euler_tour import compute_subtree_sums
from starcast.operators.ordering import (
    BUCKET_COL,
    with_running_totals,
    with_running_totals_by_bucket,
)
from starcast.runtime import materialise

HASH_LANES = ("high", "low")
# Nodes with the same minimum conv_id form a path. Each segment of this many nodes is ranked locally first.
PATH_SEGMENT_LENGTH = 4096
# Ids are serialised in runs that differ only in this many low bits.
RUN_BITS = 8
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` has, for each ``node`` and its ``parent``:

    - ``conv_id`` and ``depth``: its minimum member id and its number of turns, which together locate its text;
    - ``parent_conv_id``, ``n_convs`` and ``n_children``: the parent's minimum member id, and the node's own member and
      child counts;
    - ``n_leaves``: the number of leaves in its subtree;
    - ``saved_tokens``: the sum over its subtree of the size of each node's last turn times ``n_convs - 1``.

    ``endings`` maps each ``conv_id`` to the ``node`` where it ends. Node ids are only valid within one trie.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the SHA-256 of the conversation ids that end at each node.

        The ids are hashed in decimal, ascending and comma-separated. They are serialised in short runs in parallel.
        Only the hashing step reads a node's runs sequentially, and it holds at most one batch of them in memory.
        """
        ids_csv = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        runs = self.endings.groupBy(
            "node", shiftright("conv_id", RUN_BITS).alias("run")
        ).agg(ids_csv.alias("ids"))
        sorted_runs = (
            runs.repartition("node")
            .sortWithinPartitions("node", "run")
            .select("node", "ids")
        )
        digests = sorted_runs.mapInArrow(
            _compute_node_digests, "node bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. The root is the empty prefix.

    ``conversations`` may list additional ids, which have no turns and so end at the root. ``size`` computes a turn's
    token count from its ``role`` and ``text``, and defaults to the length of the text in UTF-8 bytes.

    - Turns are ordered by ``turn``, nulls first. Ties are broken by role and then by the SHA-256 of the text.
    - Duplicate rows count as separate turns. A null role or text is treated as empty. Null ``conv_id``s are dropped.
    - Texts of any length are hashed map-side and never shuffled. Other columns are never read.
    - If there are no conversations, there is no root and both tables are empty.

    Prefixes are identified by two sums of 64-bit hashes, so two distinct prefixes collide with probability 2**-128.
    """
    hashed_turns = materialise(
        _hash_turns(turns, octet_length("text") if size is None else size)
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    root_members = conv_ids.select(col("conv_id").cast("bigint")).dropna().distinct()
    root_columns = {
        "depth": lit(0),
        "prefix": _prefix_key(lit(0), lit(0)),
        "size": lit(0),
    }
    conv_prefixes = materialise(
        _compute_prefixes(hashed_turns).unionByName(
            root_members.withColumns(root_columns), allowMissingColumns=True
        )
    )

    distinct_prefixes = conv_prefixes.groupBy("prefix", "shorter", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    # Materialise before assigning ids, so that a retried task gives every node the same id.
    indexed_nodes = materialise(
        materialise(distinct_prefixes).withColumn("node", monotonically_increasing_id())
    )
    parents = indexed_nodes.selectExpr(
        "prefix AS shorter", "node AS parent", "conv_id AS parent_conv_id"
    )
    non_root_nodes = even_join(indexed_nodes, parents, ["shorter"])
    all_nodes = non_root_nodes.unionByName(
        indexed_nodes.where("depth = 0"), allowMissingColumns=True
    )
    nodes = materialise(
        all_nodes.select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "size"
        )
    )

    savings = nodes.withColumn("saved_tokens", (col("n_convs") - 1) * col("size"))
    subtree_sums = compute_subtree_sums(
        savings,
        ["saved_tokens"],
        xxhash64("conv_id", floor(col("depth") / PATH_SEGMENT_LENGTH)),
    )
    longest_prefixes = materialise(
        conv_prefixes.groupBy("conv_id").agg(max_by("prefix", "depth").alias("prefix"))
    )
    endings = even_join(
        longest_prefixes, indexed_nodes.select("prefix", "node"), ["prefix"]
    ).select("conv_id", "node")
    return PrefixTrie(nodes.drop("size").join(subtree_sums, "node"), endings)


def _hash_turns(turns: DataFrame, size: Column) -> DataFrame:
    """Replace each turn's text with its ``digest`` and ``size``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    cleaned_turns = turns.select(
        col("conv_id").cast("bigint"), "turn", role, text
    ).where(isnotnull("conv_id"))
    digest = unhex(sha2("text", 256))
    size = zeroifnull(size).cast("bigint")
    return cleaned_turns.select(
        "conv_id", "turn", "role", digest.alias("digest"), size.alias("size")
    )


def _compute_prefixes(hashed_turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``depth``, ``size``, ``prefix`` key and parent prefix key (``shorter``).

    A prefix is keyed by the sum of its turns' hashes, each of which includes the turn's depth. The running sums can be
    split across tasks, so conversations can be of any length.
    """
    numbered_turns = with_running_totals(
        hashed_turns, "conv_id", ["turn", "role", "digest"], {"turns": lit(1)}
    )
    hash_columns = [
        xxhash64(lit(lane), "running_turns", "role", "digest").alias(lane)
        for lane in HASH_LANES
    ]
    turn_hashes = materialise(
        numbered_turns.select(
            "conv_id",
            BUCKET_COL,
            col("running_turns").alias("depth"),
            "size",
            *hash_columns,
        )
    )
    decimal_hashes = {lane: col(lane).cast("decimal(28, 0)") for lane in HASH_LANES}
    return with_running_totals_by_bucket(
        turn_hashes, "conv_id", ["depth"], decimal_hashes
    ).select(
        "conv_id",
        "depth",
        "size",
        _prefix_key(*[col(f"running_{lane}") for lane in HASH_LANES]).alias("prefix"),
        _prefix_key(
            *[col(f"running_{lane}") - decimal_hashes[lane] for lane in HASH_LANES]
        ).alias("shorter"),
    )


def _prefix_key(*hash_sums: Column) -> Column:
    return unhex(
        md5(concat_ws(",", *[hash_sum.cast("string") for hash_sum in hash_sums]))
    )


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_runs(runs: Iterator[tuple[int, str]]) -> str:
        digest = hashlib.sha256(next(runs)[1].encode())
        for _, ids in runs:
            digest.update(f",{ids}".encode())
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = ((node, hash_runs(runs)) for node, runs in groupby(rows, itemgetter(0)))
    for digest_batch in batched(digests, ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*digest_batch)), ["node", "ends_sha256"])
