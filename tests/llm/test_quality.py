import re
from collections import Counter

from tallymill.llm.quality import (
    METRICS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tallymill.llm.queries import quality_verdicts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_rows, run_sql, get_test_data_dir, to_sorted_tuples


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_corpus_quality_metrics_match_brute_force(spark):
    texts = to_sorted_tuples(
        run_sql("SELECT doc_id, text FROM documents", get_test_data_dir("sf0.01"))
    )
    quality_df = quality_verdicts(spark, get_test_data_dir("sf0.01"))
    assert_rows(
        quality_df.select("doc_id", *METRICS, "base_failed"),
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in texts],
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()
    assert (
        quality_df.filter("kept").count()
        > 0.97 * quality_df.filter("NOT base_failed").count()
    )


def test_quality_filter_handles_edge_cases_thresholds_and_colliding_columns(
    table, large_scale_paths
):
    repeated_prefix = random_text(1, 15) + " " + random_text(1, 15) + " "
    texts = [
        random_text(2, 49),
        random_text(3, 50),
        repeated_prefix + random_text(4, 30),
        repeated_prefix + random_text(5, 29),
        "a a a a",
        "x\n \nx\n \nx \nx",
    ]
    rows = edge_case_documents() + [
        (doc_id, text, "web") for doc_id, text in enumerate(texts)
    ]
    docs_df = add_colliding_columns(table(rows, DOCUMENT_SCHEMA))
    quality_df = evaluate_quality(docs_df).select("doc_id", *METRICS, "base_failed")
    assert_rows(
        quality_df,
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text, _ in rows],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "source"),
        [row for row in rows if not brute_force_quality_metrics(row[1])[-1]],
    )
    assert filter_by_quality(docs_df.limit(0)).isEmpty()


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(
    table, large_scale_paths
):
    boilerplate = random_text(99, 60)
    pages = [
        (
            n,
            f"{random_text(n, 80)}\n{'PAGE' if n % 2 else 'page,'}  {n} of 20\n{boilerplate}\n--",
            "a",
        )
        for n in range(4)
    ]
    short_pages = [
        (10, f"{random_text(10, 10)}\n{boilerplate}", "a"),
        (11, f"{random_text(11, 10)}\n{boilerplate}\npage 1 of 2", "b"),
    ]
    duplicates = [(n, random_text(20, 60), "a") for n in range(20, 40)]
    rules = QualityRules(max_short_line_documents=3, max_long_line_documents=4)
    filtered_df = filter_by_quality(
        table(pages + short_pages + duplicates, DOCUMENT_SCHEMA), rules=rules
    )
    assert_rows(
        filtered_df,
        [(n, f"{random_text(n, 80)}\n--", "a") for n in range(4)]
        + short_pages[1:]
        + duplicates,
    )

    boundary_rules = QualityRules(max_short_line_documents=4, max_long_line_documents=5)
    assert_rows(
        filter_by_quality(
            table(pages + short_pages, DOCUMENT_SCHEMA), rules=boundary_rules
        ),
        pages + short_pages,
    )


def test_default_rules_remove_boilerplate_and_preserve_article_versions(
    table, large_scale_paths
):
    boilerplate = random_text(99, 60)
    article = f"{random_text(98, 60)}\n{random_text(97, 60)}"
    above_threshold = [
        (n, f"{random_text(n, 80 if n else 10)}\n{boilerplate}", None)
        for n in range(11)
    ]
    at_threshold = [
        (n, f"{random_text(n, 80)}\n{boilerplate}", "b") for n in range(20, 30)
    ]
    versions = [(n, f"{article}\n{random_text(n, 2)}", "b") for n in range(40, 70)]
    templated_pages = [
        (n, f"{article}\n{random_text(n, 2)}", "c") for n in range(100, 301)
    ]
    filtered_df = filter_by_quality(
        add_colliding_columns(
            table(
                above_threshold + at_threshold + versions + templated_pages,
                DOCUMENT_SCHEMA,
            )
        )
    )
    cleaned = [(n, random_text(n, 80), None) for n in range(1, 11)]
    assert_rows(
        filtered_df.select("doc_id", "text", "source"),
        cleaned + at_threshold + versions,
    )
