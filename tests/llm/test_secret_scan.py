"""All credentials in this module are synthetic test data."""

import hashlib
import re

from tallymill.llm.queries import secret_report
from tallymill.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    is_jvm_only_plan,
    add_colliding_columns,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
    write_table,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def brute_force_secret_scan(text):
    matches_by_kind = {
        "assign": [
            match
            for match in SECRET_ASSIGNMENT_PATTERN.finditer(text or "")
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    return [len(matches) for matches in matches_by_kind.values()], [
        ":".join(map(str, span)) for span in spans
    ]


def assert_scan_matches_brute_force(spark, data_dir):
    texts = dict(
        to_sorted_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir))
    )
    reports = secret_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in reports) == sorted(texts)
    for row in reports:
        counts, spans = brute_force_secret_scan(texts[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("live")
        ] == spans


def test_corpus_secret_spans_match_brute_force(spark):
    assert_scan_matches_brute_force(spark, get_test_data_dir("sf0.01"))


def test_spans_use_code_point_offsets_and_rejected_matches_are_not_rescanned(
    spark, large_scale_paths, tmp_path
):
    texts = [
        "𝒳é PassWord' := x token='" + "0a" * 12 + "' 𝒳 AKIA" + "Q7" * 8,
        "token=token: abcdefgh and secret=abcde and api_key=apikey=abcdef",
        "AKIA"
        + "B" * 15
        + " "
        + "f" * 23
        + " to\N{KELVIN SIGN}en=abcdefg ſecret=abcdefg",
        "x " * 200_000 + "passwd: hunter22",
        " ".join(f"token={n:024x}" for n in range(5_000)),
        "",
        None,
    ]
    assert_scan_matches_brute_force(
        spark,
        write_table(
            tmp_path,
            "documents",
            [{"doc_id": n, "text": t} for n, t in enumerate(texts)],
        ),
    )


def test_owner_count_distinguishes_examples_from_live_credentials(
    table, large_scale_paths
):
    example_text = "token=k3J9x7Qp2Lm8"
    leaked_token = "ghp_" + "a1B2c3D4e5F6g7H8i9"
    rows = [(n, example_text, f"owner {n}") for n in range(3)] + [
        (n, f"see {leaked_token}", "acme") for n in range(10, 40)
    ]
    findings_df = scan_secrets(
        table([*rows, (50, "password = changeme123", "acme")], DOCUMENT_SCHEMA)
    )
    verdicts_df = findings_df.select(
        "kind", "value_start", "end", "n_repositories", "n_owners", "verdict"
    ).distinct()
    expected = [("assign", 6, 18, 3, 3, "example"), ("prefixed", 4, 26, 30, 1, "live")]
    assert_rows(verdicts_df, [*expected, ("assign", 11, 22, 1, 1, "placeholder")])
    assert leaked_token not in str(findings_df.collect()) and is_jvm_only_plan(
        get_physical_plan(findings_df)
    )


def test_secret_scan_handles_edge_cases_and_colliding_columns(table):
    docs_df = add_colliding_columns(
        table(
            edge_case_documents() + [(None, "secret:a1b2c3d4", None)] * 2,
            DOCUMENT_SCHEMA,
        )
    )
    assert (
        to_sorted_tuples(
            scan_secrets(docs_df), "doc_id", "n_repositories", "n_owners", "verdict"
        )
        == [(None, 1, 1, "live")] * 2
    )
    assert scan_secrets(docs_df.limit(0)).isEmpty()
