"""Traversal of a trained tree chunk, precomputing everything that depends only on the chunk or only on the rows."""

from collections.abc import Iterator

import numpy as np

from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.nodes import (
    STEPS_PER_STRIDE,
    VISITS_PER_STEP,
    Nodes,
    Visits,
    iter_active_visits,
)
from starcast.models.trees.packed_visits import WORD_BITS, BitFieldLayout

# Tag of an unpermuted row. With feature f taken from the donor, the tag is 2 * f + 3, or one less to subtract the vote.
ORIGINAL_VERSION = 1


class TreeTraverser:
    """Traverses trees using a *handle* per row: its cells packed into one word if they fit, otherwise their offset.

    With ``donors``, each row has extra versions: the donor itself, and one copy per numeric feature with that feature
    taken from the donor. Indicator features need no copy, because no path tests them twice.
    """

    def __init__(
        self,
        nodes: Nodes,
        grid: FeatureGrid,
        cells: np.ndarray,
        donors: np.ndarray | None,
    ):
        self._grid = grid
        self._signposts = nodes.signposts(grid)
        self._goes_on = nodes.split_cell > NODE_TOTAL_CELL
        versions, layout = [cells], BitFieldLayout(grid)
        if donors is not None:
            feature_masks = np.eye(len(grid.cuts), cells.shape[1], dtype=bool)
            versions += [
                donors,
                *(np.where(mask, donors, cells) for mask in feature_masks),
            ]
        if layout.n_bits <= WORD_BITS:
            dtype = np.min_scalar_type(2**layout.n_bits - 1)
            splits = self._signposts.highest.astype(np.intp)
            self._addends, self._masks = (
                by_cell.astype(dtype).take(splits)
                for by_cell in layout.addends_and_masks()
            )
            self._cells = None
            self._handles = np.array(
                [layout.words(version).astype(dtype) for version in versions]
            )
        else:
            self._cells = np.array(versions, self._signposts.lowest.dtype).ravel()
            self._handles = np.arange(0, len(self._cells), cells.shape[1]).reshape(
                len(versions), -1
            )

    def walk(self, visits: Visits) -> Visits:
        """Advance visits to the end of the chunk. With donors they fork; see ``scoring.descend_with_permutations``."""
        if len(self._handles) == 1:
            return self._descend(visits, self._handles[0].take(visits.rows))
        return Visits.together(
            [
                visits.where([]),
                *(part for batch in steps(visits) for part in self._fork(batch)),
            ]
        )

    def _matches(self, nodes: np.ndarray, handles: np.ndarray) -> np.ndarray:
        if self._cells is not None:
            return self._signposts.at(nodes).matches(self._cells, handles)
        return (handles + self._addends.take(nodes, mode="clip")) & self._masks.take(
            nodes, mode="clip"
        ) == 0

    def _descend(self, visits: Visits, handles: np.ndarray) -> Visits:
        end_nodes = visits.nodes.astype(np.intp)
        for active in iter_active_visits(end_nodes, self._goes_on):
            active_handles = handles.take(active)
            current_nodes = end_nodes.take(active)
            for _ in range(STEPS_PER_STRIDE):
                current_nodes = self._signposts.child.take(
                    current_nodes, mode="clip"
                ) + self._matches(current_nodes, active_handles)
            end_nodes[active] = current_nodes
        return visits._replace(nodes=end_nodes)

    def _fork(self, visits: Visits) -> list[Visits]:
        original = visits.where(visits.tags == ORIGINAL_VERSION)
        end_nodes = original.nodes.astype(np.intp)
        forks = [(np.arange(0),) * 3]
        for active in iter_active_visits(end_nodes, self._goes_on):
            handle_pairs = self._handles[:2].take(original.rows[active], axis=1)
            current_nodes = end_nodes[active]
            for _ in range(STEPS_PER_STRIDE):
                row_matches, donor_matches = self._matches(current_nodes, handle_pairs)
                (diverged,) = (row_matches != donor_matches).nonzero()
                forks.append(
                    (active[diverged], current_nodes[diverged], donor_matches[diverged])
                )
                current_nodes = (
                    self._signposts.child.take(current_nodes, mode="clip") + row_matches
                )
            end_nodes[active] = current_nodes
        visit_indices, fork_nodes, donor_sides = map(np.concatenate, zip(*forks))
        features = self._grid.feature_of_cell.take(
            self._signposts.lowest.take(fork_nodes)
        )
        first_forks = _first_occurrence_indices(
            visit_indices * len(self._grid.names) + features
        )
        children = (
            self._signposts.child.take(fork_nodes[first_forks])
            + donor_sides[first_forks]
        )
        forked = Visits(
            original.rows[visit_indices[first_forks]],
            children,
            2 * features[first_forks] + 3,
        )
        subtracted = Visits(
            forked.rows, end_nodes[visit_indices[first_forks]], forked.tags - 1
        )

        permuted = Visits.together(
            [visits.where(visits.tags != ORIGINAL_VERSION), forked]
        )
        permuted_features = (permuted.tags >> 1) - 1
        versions = (permuted_features + 2) * (permuted_features < len(self._grid.cuts))
        handles = self._handles.take(versions * self._handles.shape[1] + permuted.rows)
        return [
            original._replace(nodes=end_nodes),
            subtracted,
            self._descend(permuted, handles),
        ]


def steps(visits: Visits) -> Iterator[Visits]:
    """As many visits at a time as fit into the processor's cache."""
    for start in range(0, len(visits.rows), VISITS_PER_STEP):
        yield Visits(*(field[start : start + VISITS_PER_STEP] for field in visits))


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct key."""
    index_bits = len(keys).bit_length()
    packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return (
        packed_keys.take(
            np.flatnonzero(np.diff(packed_keys >> index_bits, prepend=-1) != 0)
        )
        & (1 << index_bits) - 1
    )
