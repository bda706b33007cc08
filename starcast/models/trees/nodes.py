"""Flat-array storage for the nodes of a grove, and tree traversal for batches of rows.

A grove is stored in chunks, identified by the ``piece`` column. Chunk 0 holds the top trees (the upper levels of each
tree), with the root of tree t at node t. Chunk p holds the grove's subtrees that were grown in partition p.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starcast.functions.arrays import serialize_array, deserialize_array
from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid

TREE_CHUNK_SCHEMA = "grove bigint, piece bigint, structure binary, sums binary"
# Number of visits per batch, small enough for their arrays to stay in the CPU cache.
VISITS_PER_STEP = 16_000
# Number of levels to descend before filtering out finished visits.
STEPS_PER_STRIDE = 4


class Visits(NamedTuple):
    """Assignments of rows to nodes. During training, a visit's tag is the number of times the tree sampled the row."""

    rows: np.ndarray
    nodes: np.ndarray
    tags: np.ndarray

    @classmethod
    def at_roots(cls, tags: np.ndarray) -> "Visits":
        """Create visits to the root nodes from a (trees, rows) matrix of tags, skipping zero entries."""
        flat_indices = np.flatnonzero(tags != 0)
        trees = flat_indices // max(tags.shape[1], 1)
        return cls(flat_indices - trees * tags.shape[1], trees, tags.take(flat_indices))

    @classmethod
    def together(cls, batches: Sequence["Visits"]) -> "Visits":
        return cls(*map(np.concatenate, zip(*batches)))

    def where(self, mask: np.ndarray) -> "Visits":
        indices = np.flatnonzero(mask)
        return Visits(*(array[indices] for array in self))


class Signposts(NamedTuple):
    """Per-node split rules: the ``column`` to test, the range of matching cells and the first ``child``.

    A terminal node of a chunk matches no cell and is its own child. Rows that reach one stay there, so they do not
    have to be filtered out after every step.
    """

    column: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    child: np.ndarray

    @classmethod
    def of(
        cls, grid: FeatureGrid, split_cells: np.ndarray, children: np.ndarray
    ) -> "Signposts":
        dtype = np.min_scalar_type(max(grid.n_cells, len(grid.columns)))
        column, lowest = (
            lookup.astype(dtype).take(split_cells)
            for lookup in (grid.column_of_cell, grid.lowest_of_cell)
        )
        return cls(column, lowest, split_cells.astype(dtype), children)

    def at(self, nodes: np.ndarray) -> "Signposts":
        return Signposts(*(array.take(nodes, mode="clip") for array in self))

    def matches(self, cells: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return whether each row, given by its offset into the flattened ``cells``, matches its split rule."""
        row_cells = cells.take(row_offsets + self.column, mode="clip")
        return (row_cells >= self.lowest) & (row_cells <= self.highest)


def iter_active_visits(
    nodes: np.ndarray, is_active: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of active visit indices until none remain. The caller must advance ``nodes`` between yields."""
    for start in range(0, len(nodes), VISITS_PER_STEP):
        active = np.arange(start, min(start + VISITS_PER_STEP, len(nodes)))
        while len(active := active[np.flatnonzero(is_active[nodes[active]])]):
            yield active


@dataclass
class Nodes:
    """Tree nodes as flat arrays. A row moves to ``first_child``, or ``first_child + 1`` if it matches ``split_cell``.

    Leaves have the split cell ``NODE_TOTAL_CELL``. A node with split cell -p links to node ``first_child`` of chunk p.
    ``sums`` has shape (statistics, nodes), with the row count first, followed by the label sums.
    """

    split_cell: np.ndarray
    first_child: np.ndarray
    sums: np.ndarray

    @classmethod
    def from_bytes(cls, structure: bytes, sums: bytes) -> "Nodes":
        return cls(*deserialize_array(structure), deserialize_array(sums))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return serialize_array(
            np.array([self.split_cell, self.first_child])
        ), serialize_array(self.sums)

    @classmethod
    def joined(cls, chunks_by_id: Mapping[int, "Nodes"]) -> "Nodes":
        """Merge a grove's top trees with the subtrees from the other given chunks."""
        chunk_ids, chunks = zip(*sorted(chunks_by_id.items()))
        offsets = np.cumsum([0, *(len(chunk.split_cell) for chunk in chunks)])
        split_cell = np.concatenate([chunk.split_cell for chunk in chunks])
        first_child = np.concatenate(
            [chunk.first_child + offset for chunk, offset in zip(chunks, offsets)]
        )
        link_nodes = np.flatnonzero(np.isin(-chunks[0].split_cell, chunk_ids[1:]))
        roots = (
            offsets[np.searchsorted(chunk_ids, -split_cell[link_nodes])]
            + first_child[link_nodes]
        )
        split_cell[link_nodes], first_child[link_nodes] = (
            split_cell[roots],
            first_child[roots],
        )
        return cls(split_cell, first_child, np.hstack([chunk.sums for chunk in chunks]))

    def signposts(self, grid: FeatureGrid) -> Signposts:
        split_cells = np.maximum(self.split_cell, NODE_TOTAL_CELL)
        return Signposts.of(
            grid,
            split_cells,
            np.where(
                split_cells > NODE_TOTAL_CELL,
                self.first_child,
                np.arange(len(split_cells)),
            ),
        )

    def leads_to_leaf(self) -> np.ndarray:
        """Return whether each node is a leaf or has a descendant leaf in this chunk."""
        if not (self.split_cell < NODE_TOTAL_CELL).any():
            return np.ones(len(self.split_cell), bool)
        has_leaf = self.split_cell == NODE_TOTAL_CELL
        parents = np.flatnonzero(self.split_cell > NODE_TOTAL_CELL)
        while (
            child_has_leaf := has_leaf[self.first_child[parents]]
            | has_leaf[self.first_child[parents] + 1]
        ).any():
            has_leaf[parents[child_has_leaf]], parents = True, parents[~child_has_leaf]
        return has_leaf

    def descend(self, grid: FeatureGrid, cells: np.ndarray, visits: Visits) -> Visits:
        """Advance each visit until it reaches a leaf or a link to another chunk."""
        nodes = visits.nodes.astype(np.intp)
        split_rules = self.signposts(grid)
        flat_cells = cells.astype(split_rules.lowest.dtype).ravel()
        for active in iter_active_visits(nodes, self.split_cell > NODE_TOTAL_CELL):
            row_offsets = visits.rows[active] * cells.shape[1]
            current_nodes = nodes[active]
            for _ in range(STEPS_PER_STRIDE):
                rules = split_rules.at(current_nodes)
                current_nodes = rules.child + rules.matches(flat_cells, row_offsets)
            nodes[active] = current_nodes
        return visits._replace(nodes=nodes)

    def gains(self, n_responses: int) -> np.ndarray:
        """Return the reduction in squared error from each node's split, or 0 for nodes without a split."""
        explained = np.square(self.sums[1 : 1 + n_responses]).sum(axis=0) / np.maximum(
            self.sums[0], 1
        )
        parents = np.flatnonzero(self.split_cell > NODE_TOTAL_CELL)
        gains = np.zeros(len(explained))
        children = self.first_child[parents]
        gains[parents] = (
            explained[children] + explained[children + 1] - explained[parents]
        )
        return gains
