"""Decision trees and forests of arbitrary depth, trained as in PLANET (Panda et al. 2009).

The top of each tree is split using aggregated histograms, without shuffling the rows (``crowns``). The subtrees below
it are assigned to partitions, one per task. A row is shuffled to a partition once, along with its subtree assignments
for all trees there (``routing``), and the task grows those subtrees down to their leaves (``growth``). The fitted trees
are stored as a distributed table. For scoring, either the trees are sent to the rows in batches or the rows are routed
to the trees as in training (``scoring``).

MLlib's forests do not meet these jobs' requirements: they are limited to depth 30, give no out-of-bag predictions,
support neither permutation-test splits nor cost-complexity pruning, and draw samples that depend on the partitioning.
"""
