"""Exact top-k inner product search using a dual-tree traversal of cover trees.

The top level of the tree indexes queries and data together, partitioning both into cells by nearest centre. Each
query first searches its own cell to get a lower bound on its k-th best score. Cell pairs whose covering radii show
they cannot reach the lowest of these bounds are then pruned before any vectors are shuffled. The remaining pairs are
split into tiles of bounded size, and the tree search and pruning continue within each task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    select_centres,
    score_bounds,
)
from tallymill.llm.words import to_struct_array
from tallymill.sources.catalog import lookup_table
from tallymill.sources.workspace import checkpoint_to_parquet

# These limits bound all collected and broadcast data. Sampling only selects the centres; every vector is indexed.
MAX_CELLS = 512
SAMPLE_PER_CELL = 16
TILE_SIDE_NUMBERS = 1 << 20


def quantise(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    tile_rows: int | None = None,
) -> DataFrame:
    """Find the top ``k`` integer vectors in ``data`` by inner product for each query, excluding the query's own id.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query with
    fewer than ``k`` candidates returns all of them. ``tile_rows`` controls task size and does not affect the result.

    Rows with a null id, vector or component are dropped. Short and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored, and empty input
    gives an empty result. Raises an error if a vector's norm is large enough that a score could overflow 64 bits.
    """
    points = checkpoint_to_parquet(
        _prepare_points(queries, id_col, vector_col, True).union(
            _prepare_points(data, id_col, vector_col, False)
        )
    )
    n_rows, n_dims = points.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    tile_rows = tile_rows or max(TILE_SIDE_NUMBERS // n_dims, k)
    centres = _select_cell_centres(
        points, min(4 * n_rows // tile_rows + 1, MAX_CELLS), n_dims
    )
    points = checkpoint_to_parquet(
        points.withColumn("home", _nearest_centre(centres)).select(
            "id", "is_query", "vector", "home.*"
        )
    )
    cell_stats = (
        points.groupBy("is_query", "cell")
        .agg(count("*").alias("n"), F.max("distance").alias("radius"))
        .collect()
    )
    query_cells, data_cells = (
        {row.cell: row for row in cell_stats if row.is_query == is_query}
        for is_query in (True, False)
    )

    def search_cell_pairs(
        query_points: DataFrame, cell_pairs: Sequence[tuple[int, int]]
    ) -> DataFrame:
        tiles = _build_tiles(
            query_points,
            points.filter("NOT is_query"),
            cell_pairs,
            query_cells,
            data_cells,
            tile_rows,
        )
        grouped_tiles = tiles.groupBy("host", "block", "wave")
        return grouped_tiles.applyInArrow(
            lambda tile: _search_tile(tile, k, n_dims),
            "id long, found long, score long",
        )

    query_points = points.filter("is_query")
    local_matches = search_cell_pairs(
        query_points.withColumn("floor", lit(NO_SCORE)),
        [(cell, cell) for cell in query_cells if cell in data_cells],
    )
    local_matches = checkpoint_to_parquet(_top_k_per_query(local_matches, k))
    lower_bounds = local_matches.filter(col("rank") == k).select(
        "id", col("score").alias("floor")
    )
    query_points = query_points.join(lower_bounds, "id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )

    data_cell_ids = np.array(list(data_cells), int)
    radii = np.array([row.radius for row in data_cells.values()])
    cell_pairs = [
        (query_cell, int(data_cell))
        for query_cell, min_bound in query_points.groupBy("cell")
        .agg(F.min("floor"))
        .collect()
        for data_cell in data_cell_ids[
            score_bounds(
                centres[query_cell],
                query_cells[query_cell].radius,
                centres[data_cell_ids],
                radii,
            )
            >= min_bound
        ]
        if data_cell != query_cell
    ]
    top_k = _top_k_per_query(
        search_cell_pairs(query_points, cell_pairs).union(local_matches.drop("rank")), k
    )
    return top_k.select(
        col("id").alias("query_id"), "rank", col("found").alias("vec_id"), "score"
    )


def _prepare_points(
    df: DataFrame, id_col: str, vector_col: str, is_query: bool
) -> DataFrame:
    points = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    valid_points = points.filter(
        col("id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )
    return valid_points.groupBy("id").agg(
        F.min("vector").alias("vector"), lit(is_query).alias("is_query")
    )


def _select_cell_centres(points: DataFrame, n_cells: int, n_dims: int) -> np.ndarray:
    sample = (
        points.orderBy(xxhash64("id"), "is_query")
        .limit(n_cells * SAMPLE_PER_CELL)
        .toArrow()
    )
    vectors = (
        _vectors_to_matrix(sample["vector"].combine_chunks(), n_dims).astype(float)
        if len(sample)
        else np.zeros((1, n_dims))
    )
    return vectors[select_centres(vectors, n_cells)[0]]


def _nearest_centre(centres: np.ndarray) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = _vectors_to_matrix(vectors, centres.shape[1]).astype(float)
        if (np.square(points).sum(axis=1) >= 2.0**63).any():
            raise ValueError("a vector is too long for 64-bit scores")
        cells = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        return to_struct_array(
            {"cell": cells, "distance": np.linalg.norm(points - centres[cells], axis=1)}
        )

    return arrow_udf(assign_cells, "cell long, distance double")("vector")


def _build_tiles(
    queries: DataFrame,
    data: DataFrame,
    cell_pairs: Sequence[tuple[int, int]],
    query_cells: Mapping[int, Row],
    data_cells: Mapping[int, Row],
    tile_rows: int,
) -> DataFrame:
    """Hash-bucket each cell's data (``block``) and routed queries (``wave``) by id, so larger cells get more tiles."""
    query_counts = Counter()
    for query_cell, data_cell in cell_pairs:
        query_counts[data_cell] += query_cells[query_cell].n
    bucket_counts = [
        (
            data_cell,
            math.ceil(data_cells[data_cell].n / tile_rows),
            math.ceil(n / tile_rows),
        )
        for data_cell, n in query_counts.items()
    ]
    bucket_lookup = broadcast(
        lookup_table(
            data.sparkSession, bucket_counts, "host long, blocks long, waves long"
        )
    )
    routed_queries = queries.join(
        broadcast(lookup_table(data.sparkSession, cell_pairs, "cell long, host long")),
        "cell",
    )
    all_data_buckets, all_query_buckets = (
        explode(sequence(lit(0), col(count_col) - 1))
        for count_col in ("blocks", "waves")
    )
    data_bucket, query_bucket = (
        pmod(xxhash64("id"), count_col) for count_col in ("blocks", "waves")
    )
    tiled_queries = routed_queries.join(bucket_lookup, "host").select(
        "host", all_data_buckets, query_bucket, "id", "vector", "floor"
    )
    tiled_data = (
        data.withColumnRenamed("cell", "host")
        .join(bucket_lookup, "host")
        .select("host", data_bucket, all_query_buckets, "id", "vector")
    )
    return tiled_queries.union(tiled_data.withColumn("floor", lit(None))).toDF(
        "host", "block", "wave", "id", "vector", "floor"
    )


def _search_tile(tile: pa.Table, k: int, n_dims: int) -> pa.Table:
    """Run a dual-tree search on one tile. Query rows have a non-null ``floor``, their k-th best score so far."""
    queries = tile.filter(tile["floor"].is_valid())
    data = tile.filter(tile["floor"].is_null())
    if not len(queries) or not len(data):
        return pa.table(dict.fromkeys(("id", "found", "score"), np.empty(0, np.int64)))
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    query_vectors, data_vectors = (
        _vectors_to_matrix(table["vector"].combine_chunks(), n_dims)
        for table in (queries, data)
    )
    search = DualTreeSearch(
        query_ids, query_vectors, queries["floor"].to_numpy(), data_ids, data_vectors, k
    )
    matches = np.nonzero(search.scores > NO_SCORE)
    return pa.table(
        {
            "id": query_ids[matches[0]],
            "found": search.found[matches],
            "score": search.scores[matches],
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark also applies the limit within each task before the shuffle."""
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("score"), "found"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _vectors_to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
