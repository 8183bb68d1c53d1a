import pandas as pd
import pytest

from corpus_pipeline import STAGES, run
from tallymill.sources.catalog import SCHEMAS
from tests.llm.corpora import edge_case_documents, random_text, add_colliding_columns
from tests.support import write_table


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {n: random_text(n, 120) for n in range(30)}
    texts |= {
        30: "too short",
        31: "again and " * 60,
        32: None,
        33: texts[0],
        34: texts[1] + " more",
    }
    texts |= {
        n: f"{random_text(n, 120)}\nSubscribe to our letter" for n in range(40, 44)
    }
    docs = [
        {"doc_id": n, "text": text, "source": "b" if 20 <= n < 30 else "a"}
        for n, text in texts.items()
    ]
    chunks = run(
        spark, write_table(tmp_path, "documents", docs), str(tmp_path / "out")
    ).toPandas()
    filtered, line_deduplicated, deduplicated, mixed, _ = (
        pd.read_parquet(tmp_path / "out" / name) for name, _ in STAGES
    )

    assert (
        set(filtered.doc_id)
        == set(line_deduplicated.doc_id)
        == set(texts) - {30, 31, 32}
    )
    assert (
        filtered.text.str.contains("Subscribe").sum() == 4
        and not line_deduplicated.text.str.contains("Subscribe").any()
    )
    assert (line_deduplicated.n_chars == line_deduplicated.text.str.len()).all()
    assert sorted(deduplicated.doc_id) == sorted(
        set(line_deduplicated.doc_id) - {33, 34}
    )
    assert mixed.source.value_counts().to_dict() == {"a": 24, "b": 10}
    assert sorted(chunks.doc_id) == sorted(mixed.doc_id)
    assert all(
        list(output) == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in (filtered, deduplicated, mixed)
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_colliding_columns_and_empty_input(
    spark, table, name, stage
):
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, text, source in edge_case_documents()
    ]
    docs_df = add_colliding_columns(table(rows, SCHEMAS["documents"]))
    result_df = stage(spark, docs_df, "unused")
    assert {None, 9005, 9007} <= {
        row.doc_id for row in result_df.select("doc_id").collect()
    }
    assert name == "packing" or result_df.columns == docs_df.columns
    assert stage(spark, docs_df.limit(0), "unused").isEmpty()
