import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.components import connected_components
from tallymill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallymill.llm.odd_sketches import SimilarityConfig, estimate_similarity, signatures
from tallymill.llm.queries import near_duplicate_report
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_rows, run_sql, get_test_data_dir, to_sorted_tuples


def shingles(text, width):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, likeness):
    shingle_sets = {
        doc_id: shingles(text, likeness.shingle_words) for doc_id, text in texts
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    ):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if roots[a] != roots[b] and 100 * min_size >= likeness.min_percent * max_size:
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= likeness.min_percent * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted([roots[a], roots[b]])
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance():
    texts = [
        apply_random_edits(random_text(0, 600), n_edits, n_edits)
        for n_edits in range(14)
    ] + [random_text(1, 600)]
    sketches = np.array(
        signatures(pa.array(texts), SimilarityConfig()).field("sketch").to_pylist()
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    estimates = estimate_similarity(sketches[0], sketches)
    assert estimates[:-1] == pytest.approx(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets[:-1]
        ],
        abs=0.08,
    )
    assert estimates[0] == 1 and estimates[-1] < SimilarityConfig().min_estimate()


def test_near_duplicate_report_matches_brute_force(spark):
    texts = to_sorted_tuples(
        run_sql("SELECT doc_id, text FROM documents", get_test_data_dir("sf0.01"))
    )
    assert_rows(
        near_duplicate_report(spark, get_test_data_dir("sf0.01")),
        brute_force_clusters(texts, SimilarityConfig(3, 85)),
    )


@pytest.mark.parametrize("block_documents", [6, 500])
def test_clusters_near_threshold_match_brute_force_for_any_block_size(
    table, block_documents
):
    rng = random.Random(3)
    texts = [random_text(1, 150), random_text(2, 150)]
    for seed in range(170):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.choice([0, 1, 3, 4, 5]), seed)
        )
    rng.shuffle(texts)
    expected = brute_force_clusters(enumerate(texts), SimilarityConfig())
    actual_df = near_duplicate_groups(
        table(enumerate(texts), "doc_id long, text string"),
        SimilarityConfig(),
        block_documents,
    )
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert_rows(actual_df, expected)


def test_similarity_threshold_is_inclusive(table, large_scale_paths):
    words = random_text(1, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        "a B",
        "A b",
        "a b c",
        "É",
        "é",
    ]
    clusters_df = near_duplicate_groups(
        table(enumerate(texts), "doc_id long, text string")
    )
    assert [
        root for _, root in to_sorted_tuples(clusters_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_deduplication_handles_edge_cases_and_preserves_colliding_columns(
    table, large_scale_paths
):
    rows = edge_case_documents()
    duplicates = [(9100, rows[4][1] + " the end", "mirror"), (9101, "ONE", None)]
    docs_df = add_colliding_columns(table(rows + duplicates, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text", "source"), set(rows))
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_connected_components_converge_to_min_id_on_chain_and_star_graphs(table):
    chain = random.Random(4).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert_rows(
        connected_components(table(edges + edges[:5], "id long, root long")), expected
    )
