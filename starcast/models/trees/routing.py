"""Routing of rows from the top trees to the partitions that hold their subtrees.

A row is sent to a partition once, however many trees need it there, with one compact *routing key* per tree (the
``tickets`` column). A row is therefore shuffled at most once per partition, and subtrees that share rows are co-located
to reduce the shuffle further.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from starcast.functions.arrays import encode_binary_array, decode_binary_array
from starcast.models.trees.nodes import Nodes, Visits

# Each task processes its rows in slices that produce roughly this many visits.
VISITS_PER_SLICE = 1_000_000
ROUTING_KEYS_PER_STEP = 100_000
ROUTE_SCHEMA = StructType().add("piece", "long").add("tickets", "binary")


def slice_rows[Rows: (pa.RecordBatch, np.ndarray)](
    rows: Rows, visits_per_row: int
) -> Iterator[Rows]:
    size = max(VISITS_PER_SLICE // visits_per_row, 1)
    return (rows[start : start + size] for start in range(0, len(rows), size))


@dataclass(frozen=True)
class Routes:
    """Routing table for subtrees, with IDs ordered by chunk, grove and root. A routing key packs an ID and a tag.

    ``numbers`` maps each grove to the ID of the subtree rooted at each node of its top trees, or -1 if there is none.
    """

    numbers: dict[int, np.ndarray]
    pieces: np.ndarray
    groves: np.ndarray
    tag_bits: int

    @classmethod
    def below(cls, top_trees: Mapping[int, Nodes], max_tag: int) -> "Routes":
        sizes = [len(nodes.split_cell) for nodes in top_trees.values()]
        chunk_ids, roots = np.hstack(
            [[-nodes.split_cell, nodes.first_child] for nodes in top_trees.values()]
        )
        grove_ids = np.repeat(list(top_trees), sizes)
        order = np.lexsort((roots, grove_ids, chunk_ids))[
            np.count_nonzero(chunk_ids <= 0) :
        ]
        subtree_ids = np.full(len(chunk_ids), -1)
        subtree_ids[order] = np.arange(len(order))
        ids_by_grove = dict(zip(top_trees, np.split(subtree_ids, np.cumsum(sizes))))
        return cls(
            ids_by_grove, chunk_ids[order], grove_ids[order], max_tag.bit_length()
        )

    def send(
        self, rows: pa.RecordBatch, grove_visits: Iterable[tuple[int, Visits]]
    ) -> pa.RecordBatch:
        """Return each row once per chunk it reaches from the top trees, with the ``ROUTE_SCHEMA`` columns appended."""
        key_bits = self._ticket_bits
        entries = [np.zeros(0, np.intp)]
        for grove_id, visits in grove_visits:
            routed = visits._replace(nodes=self.numbers[grove_id].take(visits.nodes))
            routed = routed.where(routed.nodes >= 0)
            entries.append(
                routed.rows << key_bits | routed.nodes << self.tag_bits | routed.tags
            )
        entries = np.concatenate(entries)
        entries.sort()
        row_indices = entries >> key_bits
        routing_keys = (entries & (1 << key_bits) - 1).astype(self._ticket_type)
        chunk_ids = self.pieces.take((routing_keys >> self.tag_bits).astype(np.intp))
        group_starts = np.flatnonzero(
            np.diff(chunk_ids * len(rows) + row_indices, prepend=-1) != 0
        )
        route_columns = chunk_ids.take(group_starts), encode_binary_array(
            routing_keys, np.append(group_starts, len(routing_keys))
        )
        return pa.record_batch(
            [*rows.take(row_indices.take(group_starts)).columns, *route_columns],
            rows.column_names + ROUTE_SCHEMA.names,
        )

    def receive(self, rows: pa.RecordBatch) -> Iterator[tuple[int, Visits]]:
        """Yield each grove's visits to its subtree roots. All rows must have been routed to the same chunk."""
        routing_keys, counts = decode_binary_array(rows["tickets"], self._ticket_type)
        row_bits = len(rows).bit_length()
        chunk_id = rows["piece"][0].as_py()
        offsets = np.cumulative_sum(counts, include_initial=True)
        start, stop = np.searchsorted(self.pieces, [chunk_id, chunk_id + 1])
        grove_ids, grove_starts = np.unique(self.groves[start:stop], return_index=True)
        bounds = np.append(start + grove_starts, stop) << self.tag_bits
        # Upcast and sort only one grove's routing keys at a time.
        for grove_id, (lower, upper) in zip(
            grove_ids.tolist(), pairwise(bounds.tolist())
        ):
            indices = _find_indices_in_range(routing_keys, lower, upper)
            entries = (routing_keys.take(indices).astype(np.intp) - lower) << row_bits
            entries |= np.arange(len(rows)).repeat(
                np.diff(np.searchsorted(indices, offsets))
            )
            entries.sort()
            roots = entries >> row_bits + self.tag_bits
            tags = entries >> row_bits & (1 << self.tag_bits) - 1
            yield grove_id, Visits(entries & (1 << row_bits) - 1, roots, tags)

    @property
    def _ticket_bits(self) -> int:
        return len(self.pieces).bit_length() + self.tag_bits

    @property
    def _ticket_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self._ticket_bits) - 1)


def _find_indices_in_range(
    routing_keys: np.ndarray, lower: int, upper: int
) -> np.ndarray:
    batches = (
        (start, routing_keys[start : start + ROUTING_KEYS_PER_STEP])
        for start in range(0, len(routing_keys), ROUTING_KEYS_PER_STEP)
    )
    return np.concatenate(
        [
            start + np.flatnonzero((batch >= lower) & (batch < upper))
            for start, batch in batches
        ]
    )
