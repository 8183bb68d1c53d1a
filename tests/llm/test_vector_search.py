import numpy as np
import pytest
from pyspark.errors import PythonException

from tallymill.llm import sql
from tallymill.llm.cover_tree import LEAF_POINTS, NO_SCORE, CoverTree, DualTreeSearch
from tallymill.llm.queries import closest_embeddings
from tallymill.llm.vector_search import top_inner_products
from tests.llm.corpora import add_colliding_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_test_data_dir,
    write_table,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


def make_clustered_vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(0, 1000, (20, 6))[rng.integers(0, 20, n)] + rng.normal(0, 15, (n, 6))
    ).astype(np.int64)


@pytest.mark.parametrize(
    "points",
    [make_clustered_vectors(3000), np.ones((3000, 4), np.int64)],
    ids=["clusters", "copies"],
)
def test_cover_tree_satisfies_nesting_and_covering_invariants(points):
    tree = CoverTree(points)
    for members, children, centre, radius in zip(
        tree.members, tree.children, tree.centres, tree.radii
    ):
        assert np.linalg.norm(points[members] - centre, axis=1).max() <= radius
        if len(children):
            assert sorted(
                np.concatenate([tree.members[child] for child in children])
            ) == sorted(members)
            assert tree.members[children[0]][0] == members[0]
        else:
            assert len(members) <= LEAF_POINTS


def test_pruning_is_exact_and_skips_most_inner_products_on_clustered_data():
    points = make_clustered_vectors(20_000)
    ids = np.arange(20_000)
    search = DualTreeSearch(
        ids[:2000], points[:2000], np.full(2000, NO_SCORE), ids, points, k=3
    )
    scores = points[:300] @ points.T
    np.fill_diagonal(scores, NO_SCORE + 1)
    assert (
        search.found[:300] == np.argsort(-scores, axis=1, kind="stable")[:, :3]
    ).all()
    assert search.n_products < 0.2 * 2000 * 20_000


@pytest.mark.parametrize("tile_rows", [None, 150])
def test_search_handles_ties_and_duplicate_vectors_for_any_tile_size(
    table, large_scale_paths, tile_rows
):
    points = make_clustered_vectors(900) // 40
    points[::3], points[1] = points[0], 0
    rows = list(enumerate(points.tolist(), start=-5))
    actual_df = top_inner_products(
        table(rows[:220], VECTOR_SCHEMA),
        table(rows, VECTOR_SCHEMA),
        4,
        tile_rows=tile_rows,
    )
    assert_rows(actual_df, brute_force_top_k(rows[:220], rows, 4))


def test_search_handles_edge_cases_duplicate_rows_and_colliding_columns(table):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1, 2]),
        (3, [2**31 + 1, 3]),
        (4, []),
        (5, [-1] * 3000),
    ]
    vectors_df = add_colliding_columns(
        table(
            [*valid_rows, valid_rows[0], (None, [1]), (6, None), (7, [1, None])],
            VECTOR_SCHEMA,
        )
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


def test_search_handles_empty_input_and_raises_on_int64_overflow(table):
    single_df, empty_df, overflow_df = (
        table(rows, VECTOR_SCHEMA) for rows in ([(1, [1])], [], [(2, [2**40])])
    )
    assert all(
        top_inner_products(*inputs, 5).isEmpty()
        for inputs in [
            (single_df, empty_df),
            (empty_df, empty_df),
            (single_df, single_df),
        ]
    )
    with pytest.raises(PythonException, match="too long"):
        top_inner_products(single_df, overflow_df, 5)


def test_closest_embeddings_matches_reference_sql(spark, rough_tables, tmp_path):
    embeddings = [
        [0.5, -0.001],
        [1.0, float("inf")],
        [float("nan"), 1.0],
        [0.25, 0.25],
        [-0.3, 0.9],
    ]
    edge_case_dir = write_table(
        tmp_path,
        "embeddings",
        [{"vec_id": 25 * n, "embedding": x} for n, x in enumerate(embeddings)],
    )
    for data_dir in (get_test_data_dir("sf0.1"), rough_tables, edge_case_dir):
        assert_matches_sql(
            closest_embeddings(spark, data_dir), sql.CLOSEST_EMBEDDINGS, data_dir
        )
