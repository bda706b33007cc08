"""Bitsets of the rows in a block that reach each node. With one bit per row, a split handles 64 rows per operation."""

import numpy as np

from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.nodes import Nodes, Visits


class RowBitsets:
    """Routes the binned rows in ``cells`` through tree tops, caching the bitset of matching rows for each split."""

    def __init__(self, grid: FeatureGrid, cells: np.ndarray):
        self._grid, self._cells = grid, cells
        self._places = np.full(grid.n_cells, -1)
        self._sets = _pack_bits(np.zeros((0, len(cells)), bool))

    def sifted(
        self,
        tree_top: Nodes,
        roots: np.ndarray,
        tags: np.ndarray,
        is_target: np.ndarray,
    ) -> Visits:
        """Return visits to the target nodes, given each row's tag at each root. Row order is preserved per node."""
        nodes = roots
        trees = np.arange(len(tags))
        bitsets = _pack_bits(tags)
        results = []
        self._meet(tree_top.split_cell[tree_top.split_cell > NODE_TOTAL_CELL])
        while len(nodes):
            (targets,), (parents,) = (
                is_target[nodes].nonzero(),
                (tree_top.split_cell[nodes] > NODE_TOTAL_CELL).nonzero(),
            )
            results.append(
                (nodes[targets], trees[targets], bitsets.take(targets, axis=0))
            )
            repeated_parents = np.concatenate([parents, parents])
            nodes = nodes[repeated_parents]
            bitsets = bitsets.take(repeated_parents, axis=0)
            trees = trees[repeated_parents]
            non_matching = bitsets[: len(parents)]
            matching = bitsets[len(parents) :]
            matching &= self._sets.take(
                self._places[tree_top.split_cell[nodes[: len(parents)]]], axis=0
            )
            non_matching ^= matching
            nodes = tree_top.first_child[nodes]
            nodes[len(parents) :] += 1
        nodes, trees, bitsets = map(np.concatenate, zip(*results))
        counts, rows = _unpack_bitsets(bitsets)
        return Visits(
            rows,
            nodes.repeat(counts),
            tags.ravel()[(trees * tags.shape[1]).repeat(counts) + rows],
        )

    def _meet(self, splits: np.ndarray) -> None:
        if uncached := list(set(splits[self._places[splits] < 0].tolist())):
            self._places[uncached] = len(self._sets) + np.arange(len(uncached))
            new_bitsets = (
                _pack_bits(self._grid.all_matches(self._cells, split)[None])
                for split in uncached
            )
            self._sets = np.vstack([self._sets, *new_bitsets])


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    packed_bytes = np.zeros((len(flags), (flags.shape[1] + 63) // 64 * 8), np.uint8)
    packed_bytes[:, : (flags.shape[1] + 7) // 8] = np.packbits(flags, axis=1)
    return packed_bytes.view(np.uint64)


def _unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of rows in each bitset and their concatenated row indices."""
    packed_bytes = bitsets.view(np.uint8)
    nonzero_bytes = np.flatnonzero(packed_bytes != 0)
    set_bits = np.flatnonzero(
        np.unpackbits(packed_bytes.ravel()[nonzero_bytes]).view(bool)
    )
    positions = (nonzero_bytes << 3)[set_bits >> 3] | set_bits & 7
    counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.intp)
    return counts, positions - (
        8 * packed_bytes.shape[1] * np.arange(len(bitsets))
    ).repeat(counts)
