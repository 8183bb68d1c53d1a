"""All abusive text in this module is synthetic test data."""

import pandas as pd
import pyarrow as pa
import pytest

from tallymill.llm.lexicon import Lexicon, learn_lexicon
from tallymill.llm.queries import toxicity_scores
from tallymill.llm.toxicity import (
    FEATURE_NAMES,
    ToxicityTrainingConfig,
    fit_toxicity,
    extract_text_features,
)
from tests.brute_force import auc, f1
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    add_colliding_columns,
)
from tests.support import run_sql, get_test_data_dir, to_sorted_tuples, write_table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_comment(seed, is_toxic):
    return random_text(seed, 30) + (
        f" zyzzy{random_text(seed, 1)} zyzzy{random_text(-seed, 1)}s"
        if is_toxic
        else ""
    )


def test_text_features_match_hand_computed_values():
    texts = [
        "YOU 1d10t!! go, zyzzyx",
        "you a b c d e moron",
        "idiot",
        "",
        "stuuupid " + "x " * 200 + "scum trash",
    ]
    features = pd.DataFrame(
        extract_text_features(pa.array(texts), Lexicon(["zyzzy"], [2.0])),
        columns=FEATURE_NAMES,
    )
    expected_totals = {
        "insult_density": 1,
        "learned_weight": 2,
        "abuse_density": 2,
        "masked_abuse_density": 1,
    }
    expected_totals |= {
        "capitals_rate": 1,
        "exclamation_rate": 2,
        "obfuscation_rate": 1,
        "punctuation_rate": 3,
    }
    assert (features.loc[0, list(expected_totals)] * 4).to_dict() == expected_totals
    assert features.aimed_density.tolist() == [0.5, 0, 0, 0, 0]
    assert features.peak_abuse.tolist() == [
        2,
        1,
        1,
        0,
        2,
    ] and features.n_abusive.tolist() == [2, 1, 1, 0, 3]


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(table):
    rows = [(make_comment(n, n % 5 == 0), int(n % 5 == 0)) for n in range(400)]
    rows += [(make_comment(1000, True) + f" {n}", 1) for n in range(30)]
    stems = learn_lexicon(table(rows, "text string, label int")).stems
    assert stems[0] == "zyzzy" and len(stems) <= 4


def test_lexicon_learns_both_rare_and_frequent_insults(table):
    insults = ["zyzzy"] * 200 + ["qwwxt"] * 6
    rows = [
        (f"{random_text(n, 30)} {insult} {insult}", 1)
        for n, insult in enumerate(insults)
    ]
    rows += [(random_text(-n, 30), 0) for n in range(1000, 2000)] + [("", 1), (None, 1)]
    assert learn_lexicon(table(rows, "text string, label int")).stems[:2] == [
        "zyzzy ",
        "qwwxt ",
    ]


def test_lexicon_learns_insult_that_only_cooccurs_with_frequent_insults(table):
    rows = [
        (f"{random_text(n, 30)} zyzzy qwwxt vurst" + " xxyrt" * (n < 20), 1)
        for n in range(60)
    ]
    rows += [(random_text(n, 30), 0) for n in range(1000, 1400)]
    assert learn_lexicon(table(rows, "text string, label int")).stems == [
        "qwwxt ",
        "vurst ",
        "zyzzy ",
        "xxyrt ",
    ]


def test_lexicon_learns_insult_present_in_only_one_of_many_near_duplicates(table):
    rows = [
        (f"{random_text(n, 30)} {variant or 'zyzzy'}", 1)
        for n in range(8)
        for variant in range(10)
    ]
    rows += [(random_text(n, 30), 0) for n in range(1000, 1400)]
    assert learn_lexicon(table(rows, "text string, label int")).stems == ["zyzzy "]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = spark.createDataFrame(
        [(n, make_comment(n, n % 5 == 0), "web") for n in range(300)]
        + edge_case_documents(),
        DOCUMENT_SCHEMA,
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9005, None),
        (9007, 7),
    ]
    return fit_toxicity(
        add_colliding_columns(docs_df), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_learned_stem_matches_in_unseen_words_and_at_end_of_text(table, model):
    texts = [random_text(5000, 30), random_text(5000, 30) + " Zyzzyish ZYZZYEST!"]
    scored_df = model.score(table(list(enumerate(texts)), "doc_id long, text string"))
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_scoring_handles_edge_cases_and_preserves_input_columns(table, model):
    docs_df = add_colliding_columns(table(edge_case_documents(), DOCUMENT_SCHEMA))
    scored = model.score(docs_df).toPandas()
    assert (
        len(scored) == len(edge_case_documents())
        and scored.score.between(0, 0.5, inclusive="left").all()
    )
    assert scored.score[scored.doc_id.isin([9001, 9002])].nunique() == 1
    assert (
        set(scored.features)
        == set(scored.prediction)
        == set(scored["a.b"])
        == set(scored.row)
        == {"mine"}
    )
    assert model.score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(n, 1) for n in range(20)], 1.0)]
)
def test_model_falls_back_to_base_rate_with_fewer_than_two_classes(
    table, labels, score
):
    docs_df = table([(n, random_text(n, 5), None) for n in range(20)], DOCUMENT_SCHEMA)
    model = fit_toxicity(
        docs_df,
        table(labels, LABEL_SCHEMA),
        training=ToxicityTrainingConfig(max_rows=10),
    )
    assert to_sorted_tuples(
        model.score(docs_df).select("score", "predicted").distinct()
    ) == [(score, int(score))]


def test_holdout_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.1")
    scores = (
        toxicity_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    holdout = scores.merge(pd.read_parquet(f"{data_dir}/labels.parquet")).query(
        "held_out"
    )
    assert (
        f1(holdout.toxic, holdout.predicted) > 0.9
        and auc(holdout.toxic, holdout.score) > 0.95
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)

    flipped_labels_sql = f"SELECT * REPLACE (if(doc_id IN {holdout.doc_id.tolist()}, 1 - toxic, toxic) AS toxic) FROM labels"
    write_table(tmp_path, "labels", run_sql(flipped_labels_sql, data_dir))
    write_table(
        tmp_path,
        "documents",
        run_sql(
            "SELECT * REPLACE ('x' AS lang, 'y' AS source) FROM documents", data_dir
        ),
    )
    rerun_scores = (
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(rerun_scores, scores)
