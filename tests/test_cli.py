from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.cli import build_parser, main
from tallymill.jobs import all_jobs, file_jobs
from tests.support import get_test_data_dir


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs() | file_jobs())


def test_option_types_are_inferred_from_defaults():
    def parse(command_line, output_flag="--output-dir"):
        return build_parser().parse_args([*command_line.split(), output_flag, "out"])

    assert parse(
        "daily_slices_load x --run-date 2024-04-02", "--target"
    ).run_date == date(2024, 4, 2)
    assert parse("metric_alert_check x --now 2024-04-02T10:30").now == datetime(
        2024, 4, 2, 10, 30
    )
    assert (
        parse("estimate_ages_from_photos photos labels.csv --dimensions 16").dimensions
        == 16
    )
    assert parse("price_grid_search x --max-depths 2 4").max_depths == [2, 4]
    assert parse('price_grid_search x --grid {"maxBins":[8,64]}').grid == {
        "maxBins": [8, 64]
    }
    assert parse("load_listing_export x --line-breaks false").line_breaks is False
    assert parse("personal_data_masking x --key [1,0] [0,2]").key == [[1, 0], [0, 2]]


def test_job_that_persists_output_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_daily_slices", "x"])
    assert "--output-dir" in capsys.readouterr().err


def test_job_accepts_table_option_and_saves_result(spark, tmp_path):
    pq.write_table(
        pa.table({"form": ["car"], "lemma": ["vehicle"]}), tmp_path / "lemmas.parquet"
    )
    options = [
        "--dictionary",
        f"{tmp_path}/lemmas.parquet",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["purpose_term_counts", get_test_data_dir("sf0.001"), *options])
    lemmas = pq.read_table(tmp_path / "result")["lemma"].to_pylist()
    assert "vehicle" in lemmas and "car" not in lemmas
