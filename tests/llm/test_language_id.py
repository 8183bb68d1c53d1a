import numpy as np
import pandas as pd
import pytest

from tallymill.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tallymill.llm.queries import document_languages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    add_colliding_columns,
)
from tests.support import get_test_data_dir, to_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic test languages, each defined by its alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ"}


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (6, 10), (40, 15)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, distance
):
    codewords = build_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= distance
    assert codewords.any(axis=0).all() and not codewords.all(axis=0).any()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bit():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.zeros((1, 7)), np.full(codewords.shape, 1 / 7)
    )
    margins = np.where(codewords[1], 3.0, -3.0) * np.where(np.eye(7), -1, 1)
    assert uniform_model.distances(margins).argmin(axis=1).tolist() == [1] * 7

    margins[0, 0] *= 50
    weighted_model = LanguageModel(
        list("abcd"),
        codewords,
        uniform_model.weights,
        np.tile([0, *[1 / 6] * 6], (4, 1)),
    )
    assert (
        uniform_model.distances(margins)[0].argmin()
        != 1
        == weighted_model.distances(margins)[0].argmin()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 25, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    rows += [(None, None, "aa"), (1, "12 !", "digits"), (2, "abc", None)] + [
        rows[0]
    ] * 100
    return fit_language_model(
        add_colliding_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)),
        rows_per_language=40,
    )


def test_classifies_full_text_and_flags_ambiguous_predictions(table, model):
    mixed_text = (
        random_text(1, 3_000, ALPHABETS["aa"])
        + " "
        + random_text(2, 30_000, ALPHABETS["bb"])
    )
    texts = [random_text(900, 8, ALPHABETS["el"]).upper(), mixed_text, "ж"]
    result = sorted(
        identify_languages(
            table(enumerate(texts), "doc_id long, text string"), model
        ).collect()
    )
    assert model.languages == ["aa", "bb", "el"]
    assert [(row.lang_pred, row.ambiguous) for row in result[:2]] == [
        ("el", False),
        ("bb", False),
    ]
    assert (
        result[2].ambiguous
        and result[2].score < 0.6
        and result[2].runner_up not in (None, result[2].lang_pred)
    )


def test_handles_edge_case_rows_and_colliding_columns(table, model):
    docs = add_colliding_columns(
        table([*edge_case_documents(), (1, "12 ́ ?", None)], DOCUMENT_SCHEMA)
    )
    result = identify_languages(docs, model)
    assert to_sorted_tuples(result.where("lang_pred = 'und'"), "doc_id", "score") == [
        (n, 0.0) for n in (1, 9001, 9002, 9003)
    ]
    assert (
        result.where("score BETWEEN 0 AND 1 AND verdict = 'mine'").count()
        == docs.count()
    )
    assert result.where("doc_id = 9007").distinct().count() == 1
    assert identify_languages(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "hello", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(table, rows, verdict):
    model = fit_language_model(table(rows, LABELLED_SCHEMA))
    assert to_sorted_tuples(
        identify_languages(table([("word",)], "text string"), model),
        "lang_pred",
        "score",
    ) == [verdict]


def test_held_out_accuracy(spark):
    predictions = document_languages(spark, get_test_data_dir("sf0.01")).toPandas()
    held_out = predictions.merge(
        pd.read_parquet(f"{get_test_data_dir('sf0.01')}/documents.parquet")
    ).query("held_out")
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() > 0.98
