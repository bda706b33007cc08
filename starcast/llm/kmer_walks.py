"""Merging of consecutive duplicate edges in a De Bruijn graph into walks.

An edge goes from the node at its own position to the node at the next word. Joining each node's incoming edges to its
outgoing edges links consecutive edges in a single join, regardless of walk length. Unmatched rows are walk endpoints.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lead, lit

from starcast.llm.kmer_edges import PLACE, SOURCE, join_edges

MAX_WALK_EDGES = 512


def merge_edges_into_walks(edges: DataFrame) -> DataFrame:
    """Return ``PLACE``, ``SOURCE`` and ``n_edges`` for each maximal run of edges consecutive in both document and source.

    ``edges`` must be materialised. Walks are also split at source offsets that are multiples of ``MAX_WALK_EDGES``,
    which bounds the number of junctions a walk can cross.
    """
    outgoing = edges.withColumn("is_left", lit(True))
    next_offsets = {name: col(name) + 1 for name in ("start", "source_start")}
    incoming = edges.withColumns(next_offsets | {"is_entered": lit(True)})
    nodes = join_edges(outgoing, incoming, [*PLACE, *SOURCE], "full", edges.count())
    endpoints = nodes.where(
        isnull("is_left")
        | isnull("is_entered")
        | (col("source_start") % MAX_WALK_EDGES == 0)
    )
    alignment_window = Window.partitionBy(
        "doc_id", "source_id", col("start") - col("source_start")
    ).orderBy("start")
    with_lengths = endpoints.withColumn(
        "n_edges", lead("start").over(alignment_window) - col("start")
    )
    return with_lengths.where("is_left").select(*PLACE, *SOURCE, "n_edges")
