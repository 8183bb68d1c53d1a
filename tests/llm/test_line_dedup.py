from tallymill.llm import sql
from tallymill.llm.line_dedup import remove_boilerplate_lines
from tallymill.llm.queries import boilerplate_free_texts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    is_jvm_only_plan,
    add_colliding_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    get_test_data_dir,
)


def test_boilerplate_ratio_is_computed_per_site(table, large_scale_paths):
    def make_site_rows(start_id, source, n_pages, n_with_menu):
        return [
            (
                start_id + n,
                f"own {start_id + n}" + "\n Menu\r\n\nMenu" * (n < n_with_menu),
                source,
            )
            for n in range(n_pages)
        ]

    above_threshold = make_site_rows(0, None, 5, 3)
    at_threshold = make_site_rows(100, "large", 6, 3)
    tiny_site = make_site_rows(200, "tiny", 2, 2)
    duplicates = [(n, "the same\ntext", "mirror") for n in range(300, 330)]
    cleaned = remove_boilerplate_lines(
        table(above_threshold + at_threshold + tiny_site + duplicates, DOCUMENT_SCHEMA),
        max_ratio=0.5,
    )
    unchanged = above_threshold[3:] + at_threshold + tiny_site + duplicates
    assert_rows(
        cleaned,
        [(n, f"own {n}\n", None, 2) for n in range(3)]
        + [(*row, 0) for row in unchanged],
    )
    assert is_jvm_only_plan(get_physical_plan(cleaned))


def test_preserves_edge_case_rows_and_colliding_columns(table, large_scale_paths):
    boilerplate_rows = [
        (None, "Menu", "shop"),
        (1, "Menu\na", "shop"),
        (1, "Menu\na", "shop"),
        (1, "b\nMenu", "shop"),
    ]
    docs = add_colliding_columns(
        table(edge_case_documents() + boilerplate_rows, DOCUMENT_SCHEMA)
    )
    cleaned = remove_boilerplate_lines(docs)
    expected = [row[:2] for row in edge_case_documents()] + [
        (None, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    assert_rows(
        cleaned.filter("key = 'mine' AND decision = 'mine'").select("doc_id", "text"),
        expected,
    )
    assert cleaned.columns == [*docs.columns, "n_lines_removed"]
    assert remove_boilerplate_lines(docs.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, rough_tables):
    for data_dir in (get_test_data_dir("sf0.01"), rough_tables):
        assert_matches_sql(
            boilerplate_free_texts(spark, data_dir),
            sql.BOILERPLATE_FREE_TEXTS,
            data_dir,
        )
