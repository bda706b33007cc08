"""Distributed list ranking: computing the position of every item in a set of linked lists.

Lists are contracted until the remainder fits in one task. In each step, every run of consecutive items in a partition
is replaced by a single item with their combined length. Positions are then propagated back with one join per step. Each
step shortens the lists by at least a third, so the total shuffle volume is a small multiple of the item count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from starcast.runtime import materialise

ITEMS_PER_TASK = 1_000_000
MIN_PARTITIONS = 8
JOINS_PER_PLAN = 8
RUN_SCHEMA = (
    "item bigint, head bigint, position bigint, successor bigint, length bigint"
)


def rank_lists(links: DataFrame, locality_key: Column | None = None) -> DataFrame:
    """Return each ``item`` with the ``head`` of its list and its zero-based ``position`` in that list.

    ``links`` must be materialised and have one row per ``item``, with a nullable ``successor``. Items with the same
    ``locality_key`` start in the same partition, which saves steps if they tend to be consecutive; the key must not be
    heavily skewed. Links that form a cycle raise an error.
    """
    n_items = links.count()
    items_per_partition = max(min(ITEMS_PER_TASK, n_items // MIN_PARTITIONS), 1)
    items = links.withColumn("length", lit(1).cast("bigint"))
    steps = []
    while True:
        n_partitions = max(math.ceil(n_items / items_per_partition), 1)
        partition_id = (
            _assign_random_partition(n_partitions, len(steps))
            if steps or locality_key is None
            else pmod(F.hash(locality_key), lit(n_partitions))
        )
        partitioned = items.repartitionById(n_partitions, partition_id).select(
            "item", "successor", "length"
        )
        steps.append(materialise(partitioned.mapInArrow(_contract_runs, RUN_SCHEMA)))
        items = steps[-1].where(col("item") == col("head"))
        n_items, n_links = items.agg(count("*"), count("successor")).first()
        if not n_links:
            break

    ranks = steps.pop().select("item", "head", "position")
    for n_joins, step in enumerate(reversed(steps), start=1):
        members = step.select(
            "item", col("head").alias("run"), col("position").alias("in_run")
        )
        joined = members.join(ranks.withColumnRenamed("item", "run"), "run")
        ranks = joined.select(
            "item", "head", (col("position") + col("in_run")).alias("position")
        )
        ranks = ranks if n_joins % JOINS_PER_PLAN else materialise(ranks)
    return ranks


def _assign_random_partition(n_partitions: int, step: int) -> Column:
    """Return a partition id for each item, based on the higher pseudorandom priority of its incoming and outgoing links.

    A link's priority is a hash of its target item, so a link that outranks both neighbours has both its endpoints in
    the same partition. Partitions cover equally likely ranges of the maximum priority.
    """
    incoming_priority, outgoing_priority = (
        xxhash64(name, lit(step)) / 2.0**64 + 0.5 for name in ("item", "successor")
    )
    max_priority = greatest(
        incoming_priority, when(isnotnull("successor"), outgoing_priority)
    )
    return least(
        floor(max_priority * max_priority * n_partitions), lit(n_partitions - 1)
    ).cast("int")


def _contract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the runs in one partition by pointer jumping. Each run's head gets the run's ``successor`` and ``length``."""
    if not (partition_batches := list(batches)):
        return
    items, successors, lengths = pa.concat_batches(partition_batches).columns
    indices = np.arange(len(items))
    lengths = lengths.to_numpy()
    successor_indices = pc.index_in(successors, items).fill_null(-1).to_numpy()
    non_tails = np.flatnonzero(successor_indices >= 0)
    tails = np.flatnonzero(successor_indices < 0)
    heads = indices.copy()
    positions = np.zeros_like(indices)
    heads[successor_indices[non_tails]], positions[successor_indices[non_tails]] = (
        non_tails,
        lengths[non_tails],
    )
    is_head = positions == 0
    for _ in range(len(items).bit_length()):
        positions = positions + positions[heads]
        heads = heads[heads]
    if not is_head[heads].all():
        raise ValueError("The links form a cycle.")
    tail_by_head = indices.copy()
    tail_by_head[heads[tails]] = tails
    run_tails = pa.array(tail_by_head, mask=~is_head)
    run_columns = successors.take(run_tails), pa.array(positions + lengths).take(
        run_tails
    )
    yield pa.record_batch(
        [items, items.take(heads), positions, *run_columns], RUN_SCHEMA.split()[::2]
    )
