import pytest

from tallymill.sources.delimited import (
    UNPARSED_COLUMN,
    MissingHeaderError,
    parse_failures,
    read_delimited,
    read_sheet_export,
)
from tallymill.sources.files import read_labelled_files
from tests.support import assert_rows, get_physical_plan

COLUMN_TYPES = {"": None, "RowNo": "int", " Full Name ": "string", "a.b": "double"}
SHEET_COLUMNS = {"order_id": "bigint", "amount": "int"}


def test_unparseable_values_become_null_and_are_reported(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        '\tRowNo\t Full Name \ta.b\n0\t1\t" x\t""y""\nz"\t1.5\n1\t2\t\tmany\n'
    )
    df = read_delimited(spark, str(tmp_path), COLUMN_TYPES, "\t")
    assert df.columns == ["row_no", "full_name", "a_b", UNPARSED_COLUMN]
    assert_rows(df.drop(UNPARSED_COLUMN), [(1, ' x\t"y"\nz', 1.5), (2, None, None)])
    assert_rows(parse_failures(df), [("a_b", 1, "many")])


def test_read_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",RowNo,a.b, Full Name \n0,1,1.5,x\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), COLUMN_TYPES).collect()


def test_read_sheet_export_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Amounts by order id\n,Order Id,Amount ,Notes\n,1,10,\n,1,10,x\n,1.5,3,\nTotal,,20\n"
    )
    (tmp_path / "b.csv").write_bytes(b"AMOUNT,order_id\r\n,2\r\n")
    df, n_lines = read_sheet_export(
        spark, str(tmp_path), SHEET_COLUMNS, "order_id", width=4
    )
    assert_rows(df.drop(UNPARSED_COLUMN), [(1, 10), (1, 10), (2, None)])
    assert n_lines == 8


@pytest.mark.parametrize(
    ("text", "missing"), [("Order Id,Sum\n1,2\n", "amount"), ("1,2\n", "order_id")]
)
def test_read_sheet_export_raises_if_any_file_lacks_required_header(
    spark, tmp_path, text, missing
):
    (tmp_path / "good.csv").write_text("Order Id,Amount\n1,2\n")
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(
        MissingHeaderError, match=f"bad.csv has no column for {missing}"
    ):
        read_sheet_export(spark, str(tmp_path), SHEET_COLUMNS, "order_id", width=2)


def test_files_are_joined_to_labels_without_reading_content(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for name in ("a.bin", "with space+é.bin", "stray.bin"):
        (tmp_path / "files" / name).write_bytes(b"\0\1\2")
    (tmp_path / "labels.csv").write_text(
        "file_name,label\na.bin,30\nwith space+é.bin,\nlost.bin,5\n"
    )
    joined_df = read_labelled_files(
        spark, str(tmp_path / "files"), str(tmp_path / "labels.csv")
    ).drop("content")
    assert "content" not in get_physical_plan(joined_df)
    expected = [
        ("a.bin", "paired", 3, 30),
        ("with space+é.bin", "paired", 3, None),
        ("lost.bin", "no_file", None, 5),
        ("stray.bin", "no_label", 3, None),
    ]
    assert_rows(joined_df, expected)
