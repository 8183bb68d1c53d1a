import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.llm.mixing import MixConfig, mix_sources, plan_mix
from tallymill.llm.queries import source_mix
from tallymill.llm.splitting_tree import (
    assign_blocks_to_shards,
    hypergeometric,
    multivariate_hypergeometric,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    is_jvm_only_plan,
    add_colliding_columns,
    split_words,
)
from tests.support import (
    get_physical_plan,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
)


def brute_force_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def test_samples_follow_hypergeometric_distribution(spark):
    params = (lit(n).cast("long") for n in (7, 13, 9))
    observed = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(*params, col("id")).alias("k"))
        .count()
        .collect()
    )
    expected_pmf = [
        math.comb(7, k) * math.comb(13, 9 - k) / math.comb(20, 9) for k in range(8)
    ]
    assert [observed.get(k, 0) / 20_000 for k in range(8)] == pytest.approx(
        expected_pmf, abs=0.01
    )


def test_multivariate_samples_have_exact_total_and_are_unbiased(spark):
    counts = np.array([50, 0, 3, 1000, 147])
    population = lit(counts.tolist()).cast("array<long>")
    samples_df = spark.range(500).select(
        multivariate_hypergeometric(population, lit(300).cast("long"), col("id"))
    )
    samples = np.array([row[0] for row in samples_df.collect()])
    assert (
        (samples.sum(axis=1) == 300).all()
        and (samples >= 0).all()
        and (samples <= counts).all()
    )
    assert samples.mean(axis=0) == pytest.approx(counts / 4, abs=1)


@pytest.mark.parametrize("n_shards", [1, 7, 100])
def test_assigns_each_block_once_and_balances_shards(table, n_shards):
    block_counts = {1: 400, 2: 1, 5: 130}
    assignments = to_sorted_tuples(
        assign_blocks_to_shards(
            table(block_counts.items(), "source_no long, n_blocks long"),
            n_shards,
            seed=1,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source, n in block_counts.items() for block in range(n)
    ]
    sizes = Counter(shard for *_, shard in assignments)
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


@pytest.mark.parametrize("scale", ["sf0.01", "rough"])
def test_sampled_size_per_source_is_close_to_capped_target(spark, rough_tables, scale):
    data_dir = rough_tables if scale == "rough" else get_test_data_dir(scale)
    rows = to_sorted_tuples(
        run_sql("SELECT doc_id, source, text FROM documents", data_dir)
    )
    docs = {doc_id: (source, len(split_words(text))) for doc_id, source, text in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    mix = source_mix(spark, data_dir).collect()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = brute_force_target_sizes(source_sizes)
    assert sorted(row.doc_id for row in mix) == sorted(docs)
    for row in mix:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == size * len(row.places) <= 3 * size
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for doc_source, size in docs.values() if doc_source == source)
            / 2
            + 1e-6
        )


def test_named_weights_cap_small_source_and_exclude_unlisted_sources(table):
    rows = [
        (n, random_text(n, 10), source)
        for n, source in enumerate(["big"] * 80 + ["small"] * 5 + ["other"] * 15)
    ]
    plan = plan_mix(table(rows, DOCUMENT_SCHEMA), MixConfig({"big": 1, "small": 9}))
    sampled_sizes = plan.groupBy("source_size", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert to_sorted_tuples(sampled_sizes) == [
        (50, 150.0, 150),
        (150, 0.0, 0),
        (800, 850.0, 850),
    ]


def test_last_document_is_best_fit_for_remaining_budget(table):
    sizes = [100] * 20 + [7, 21, 60] * 30
    rows = [(n, random_text(n, size), "web") for n, size in enumerate(sizes)]
    plan = plan_mix(table(rows, DOCUMENT_SCHEMA), MixConfig([1], budget=6 / sum(sizes)))
    assert to_sorted_tuples(
        plan.filter("copies > 0"), "size", "position", "copies"
    ) == [(7, 1, 1)]
    assert to_sorted_tuples(plan, "position") == [
        (position + 1,) for position in range(len(sizes))
    ]


def test_mixing_edge_case_rows_is_independent_of_partitioning(table, large_scale_paths):
    rows = edge_case_documents() + [(n, random_text(n, 900), "hot") for n in range(60)]
    docs = add_colliding_columns(table(rows, DOCUMENT_SCHEMA))
    config = MixConfig((5, 2, 1), block_rows=2, min_shards=4)
    mixed = mix_sources(docs, config)
    result = to_sorted_tuples(mixed, "shard", "place", "doc_id", "text", "source")
    assert result == to_sorted_tuples(
        mix_sources(docs.repartition(5), config),
        "shard",
        "place",
        "doc_id",
        "text",
        "source",
    )
    assert {row[2:] for row in result} <= set(rows) and {row[0] for row in result} == {
        0,
        1,
        2,
        3,
    }
    copies = Counter(row[2] for row in result)
    assert (copies[None], copies[9007]) == (3, 6)
    assert (
        is_jvm_only_plan(get_physical_plan(mixed))
        and mix_sources(docs.limit(0), config).isEmpty()
    )
