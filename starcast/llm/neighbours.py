"""Approximate nearest neighbours by Euclidean distance, using greedy search over an NN-descent graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    row_number,
    size,
    sqrt,
    zip_with,
)

from starcast.llm.corpus import deduplicate_by_key
from starcast.llm.graph_search import RecallNotReachedError, search_graph
from starcast.llm.nn_descent import NeighbourGraph, build_graph
from starcast.operators.joins import salted_join
from starcast.runtime import materialise

# Candidates within this relative tolerance of the cutoff distance are kept for exact rescoring.
ROUNDING_TOLERANCE = 1e-9
MAX_DEGREE = 256


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    degree: int = 32,
    beam_width: int = 384,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest other rows.

    ``embeddings`` has a ``vec_id`` and an ``embedding``, and ``is_query`` is a predicate on ``vec_id``. The score is
    the exact distance in double precision, with ties broken by the smaller id. Rows with a null id are dropped, as are
    vectors that are null, all zero, or contain a null or non-finite value. Duplicate ids keep the greatest vector.
    Shorter vectors are zero-padded, so every vector costs as much as the longest one. Identical vectors share one graph
    node and one search. Empty input returns no rows, and other columns are never read.

    The result always meets ``min_recall`` on the queries used to measure recall. If necessary, the graph is rebuilt
    with twice the ``degree``. ``RecallNotReachedError`` is raised once that would exceed ``MAX_DEGREE``.
    """
    vectors = _prepare_vectors(embeddings)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # A query and its k nearest neighbours can include at most k + 1 duplicates of a vector.
    capped_vectors = vectors.withColumn("place", duplicate_rank).where(
        col("place") <= k + 1
    )
    distinct_vectors = materialise(
        capped_vectors.groupBy("vector").agg(collect_list("vec_id").alias("ids"))
    )

    queries = vectors.where(is_query).withColumnRenamed("vec_id", "query_id")
    distinct_queries = materialise(
        queries.groupBy("vector").agg(F.min("query_id").alias("search"))
    )
    graph, beams = _build_and_search_graph(
        distinct_vectors,
        distinct_queries,
        k + 1,
        max(degree, k),
        max(beam_width, k + 1),
        min_recall,
    )
    max_distance = coalesce(
        get("beam.distance", k) * (1 + ROUNDING_TOLERANCE), lit(float("inf"))
    )
    candidates = beams.select(
        "search",
        col("vector").alias("wanted"),
        max_distance.alias("reach"),
        inline("beam"),
    )
    matches = salted_join(
        candidates.where(col("distance") <= col("reach")),
        graph.points,
        ["node"],
        "inner",
    )
    scored = matches.select(
        "search",
        _euclidean_distance("wanted", "vector").alias("score"),
        explode("ids").alias("vec_id"),
    )

    query_to_search = salted_join(
        queries, distinct_queries, ["vector"], "inner"
    ).select("query_id", "search")
    neighbours = salted_join(query_to_search, scored, ["search"], "inner").where(
        col("vec_id") != col("query_id")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _build_and_search_graph(
    distinct_vectors: DataFrame,
    distinct_queries: DataFrame,
    k: int,
    degree: int,
    beam_width: int,
    min_recall: float,
) -> tuple[NeighbourGraph, DataFrame]:
    graph = build_graph(distinct_vectors, degree)
    try:
        return graph, search_graph(graph, distinct_queries, k, beam_width, min_recall)
    except RecallNotReachedError:
        if 2 * degree > MAX_DEGREE:
            raise
    return _build_and_search_graph(
        distinct_vectors, distinct_queries, k, 2 * degree, beam_width, min_recall
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = deduplicate_by_key(
        vectors.where(is_finite & exists("vector", lambda value: value != 0)),
        "vec_id",
        "vector",
    )
    n_dims = vectors.agg(F.max(size("vector"))).first()[0] or 0
    vector_type = vectors.schema["vector"].dataType
    padding = array_repeat(lit(0), n_dims - size("vector")).cast(vector_type)
    return vectors.withColumn("vector", concat("vector", padding))


def _euclidean_distance(left: str, right: str) -> Column:
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y.cast("double"))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
