import numpy as np

from tallymill.learning.metrics import confusion_report, regression_metrics, roc_auc
from tests.brute_force import auc
from tests.support import assert_rows


def test_regression_metrics(table):
    df = table(
        [("a", 100.0, 50.0), ("a", 0.0, 0.0), ("a", None, 1.0), ("flat", 2.0, 1.0)],
        "key string, y double, p double",
    )
    expected = [
        ("a", 2, 25.0, 1250.0, 1250**0.5, 0.5, 100 / 3),
        ("flat", 1, 1.0, 1.0, 1.0, None, 200 / 3),
    ]
    assert_rows(regression_metrics(df, "y", "p", ["key"]), expected)


def test_confusion_report_scores_absent_class_as_zero(table):
    report = confusion_report(
        table([(0, 0), (None, 1), (2, 1)], "y int, p int"), "y", "p"
    )
    assert_rows(
        report, [(0, 1, 0, 1, 1.0, 1.0, 1.0, 1.0), (1, 0, 0, 0, 0.0, 0.0, 0.0, 1.0)]
    )


def test_roc_auc_matches_pairwise_reference(table, large_scale_paths):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 500)
    scores = np.round(labels + rng.normal(size=500), 1)
    rows = [("noisy", int(label), score) for label, score in zip(labels, scores)] + [
        ("tied", 0, 1.0),
        ("tied", 1, 1.0),
        ("one class", 1, 0.3),
    ]
    result = roc_auc(
        table(rows, "key string, y int, score double"), "y", "score", ["key"]
    )
    assert_rows(
        result, [("noisy", auc(labels, scores)), ("tied", 0.5), ("one class", None)]
    )
