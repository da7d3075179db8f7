"""Reading exports and CSV files. The faulty lines are made up for the tests."""

from datetime import date
from pathlib import Path

import pytest

from statloom.plans import exports as export_jobs
from statloom.plans.quotes import quote_files_load, stock_dependence_report
from statloom.session import temporary_settings
from statloom.sources.csv import (
    read_csv_as_text,
    read_csv_with_inferred_schema,
    split_csv_texts,
)
from statloom.sources.exports import read_exports, parse_exports
from statloom.sources.lines import data_lines, read_lines, write_lines
from statloom.sources.tables import SCHEMAS, read_table
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, make_df, collect_tuples, write_tables


def test_headers_are_removed_from_files_with_multiple_input_splits(spark, tmp_path):
    lines = [f"{store},1,2024-04-01,{store}.5,7,1,0,0,0" for store in range(400)]
    concatenated_lines = [
        "\ufeff" + HEADER,
        *lines[:150],
        "",
        "\ufeff" + HEADER,
        *lines[150:300],
    ]
    (tmp_path / "crlf.csv").write_bytes("\r\n".join(concatenated_lines).encode())
    (tmp_path / "lf.csv").write_text(
        "\n".join([HEADER.lower(), *lines[300:], HEADER.lower(), ""])
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        parsed_df = read_exports(spark, str(tmp_path))
        df = parsed_df.select("store_id", "sales_amount", "school_holiday")
        assert sorted(collect_tuples(df)) == [
            (store, store + 0.5, "0") for store in range(400)
        ]


def test_lines_round_trip_with_bounded_file_count_and_size(spark, tmp_path):
    files = {f"small{i}": ["a,b", f"{i},\r ", "c,d"] for i in range(100)}
    files["large"] = ["c,d", *["x,ü"] * 800, "a,b", "c,d", ""]
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    lines_df = make_df(spark, rows, SCHEMAS["store_export_lines"])
    output_dir = str(tmp_path / "files")
    write_lines(lines_df, output_dir, file_bytes=600)
    assert_same_rows(
        data_lines(read_lines(spark, output_dir, line_end="\n")).select("line_text"),
        data_lines(lines_df).select("line_text"),
    )
    line_counts = [
        path.read_bytes().count(b"\n") for path in Path(output_dir).rglob("part-*")
    ]
    assert len(line_counts) <= 16 and max(line_counts) < 200


def test_malformed_lines_are_quarantined_with_reasons(spark, tmp_path):
    lines = [HEADER, "1,1,d,5,7,1,0,0,0", "1,1", "1,1,d,n/a,7,1,0,0,0", "1,1,d,n/a"]
    lines += ["", "1,1,d,,,,,,"]
    rows = [("f", *line) for line in enumerate(lines, start=1)]
    data_dir = write_tables(tmp_path / "data", {"store_export_lines": rows})
    audit_df = export_jobs.export_line_audit(
        spark, data_dir, str(tmp_path / "quarantine")
    )
    assert collect_tuples(audit_df) == [("f", 7, 1, 1, 5, 2, 0, 2, 2, 0)]
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "quarantine")))) == [
        ("f", 3, lines[2], "too few fields"),
        ("f", 4, lines[3], "unreadable sales"),
        ("f", 5, lines[4], "too few fields, unreadable sales"),
    ]


def test_enrich_sales_preserves_columns_and_is_idempotent(spark, odd_dir):
    parsed_df = parse_exports(read_table(spark, odd_dir, "store_export_lines"))
    enriched_df = export_jobs.enrich_sales(parsed_df)
    enriched_twice_df = export_jobs.enrich_sales(enriched_df)
    assert_same_rows(enriched_df.select(*parsed_df.columns), parsed_df)
    assert enriched_twice_df.columns == enriched_df.columns
    assert_same_rows(enriched_twice_df, enriched_df)


def test_reads_csv_with_explicit_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,B,C\n1,"x,""y""",3\n2\n')
    df = read_csv_as_text(spark, str(tmp_path), ["p", "q", "r"])
    assert df.columns == ["p", "q", "r"]
    assert collect_tuples(df) == [("1", 'x,"y"', "3"), ("2", None, None)]


def test_reads_csv_with_inferred_schema_and_type_overrides(spark, tmp_path):
    lines = ["Date,Adj Close,Volume,Lots", "2024-01-02,3,7,7.5", "null,4,null,8"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    inferred_df = read_csv_with_inferred_schema(spark, str(tmp_path), null_text="null")
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "date",
        "int",
        "int",
        "double",
    ]
    type_overrides = {
        "Date": "date",
        "Adj Close": "double",
        "Volume": "bigint",
        "Lots": "bigint",
    }
    df = read_csv_with_inferred_schema(
        spark, str(tmp_path), type_overrides, null_text="null"
    )
    assert dict(df.dtypes) == type_overrides
    assert collect_tuples(df) == [(date(2024, 1, 2), 3, 7, None), (None, 4, None, 8)]


def test_each_csv_string_is_parsed_with_its_own_header(spark):
    rows = [
        (1, "a,b c\n1,2"),
        (2, '\ufeff"b c",a\r\n3,"4,5"\r\n'),
        (3, "a,z\n6,7\n"),
        (4, None),
    ]
    df = split_csv_texts(
        make_df(spark, rows, "id int, text string"), "text", ["a", "b c"]
    )
    assert sorted(collect_tuples(df)) == [
        (1, "1", "2"),
        (2, "4,5", "3"),
        (3, "6", None),
    ]


def test_stocks_are_reported_without_index_quotes(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"quote_files": [("A", None)]})
    assert collect_tuples(stock_dependence_report(spark, data_dir)) == [
        ("A", 0, 0, *[None] * 6)
    ]


def test_any_number_of_extra_fields_is_ignored(spark):
    rows = [("f", 1, HEADER), ("f", 2, '1,2,"d",4.5,5,1,0,a,b' + ",x" * 30_000)]
    parsed_df = parse_exports(make_df(spark, rows, SCHEMAS["store_export_lines"]))
    assert collect_tuples(parsed_df) == [
        ("f", 2, 1, 2, "d", 4.5, 5, 1, 0, "a", "b", "5")
    ]


def test_small_exports_write_one_file_per_header_regardless_of_partition_count(
    spark, tmp_path
):
    rows = [
        (f"f{file}", line, f"{file},{line}") for file in range(50) for line in range(20)
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        write_lines(
            make_df(spark, rows, SCHEMAS["store_export_lines"]), str(tmp_path / "files")
        )
    assert len(list(tmp_path.rglob("part-*"))) == 50


@pytest.mark.parametrize("first_line", [HEADER, "\ufeff" + HEADER])
def test_byte_order_marks_are_preserved_in_archived_lines(spark, tmp_path, first_line):
    lines = [
        first_line,
        "1,1,d,5",
        "\ufeff" + HEADER,
        HEADER,
        "\ufeff2,1,d,6",
        "\ufeff",
    ]
    rows = [("f", *line) for line in enumerate(lines, start=1)]
    data_dir = write_tables(tmp_path, {"store_export_lines": rows})
    df = export_jobs.store_sales_ingest(spark, data_dir).select(
        "store_id", "sales_amount"
    )
    assert_same_rows(df, [(1, 5.0), (None, 6.0), (None, None), (None, None)])
    assert export_jobs.export_line_audit(spark, data_dir).first().data_lines == 4


def test_export_jobs_read_from_csv_directory(spark, tmp_path):
    sales = [10, 11, 12, 13, 500]
    (tmp_path / "april.csv").write_text(
        "\n".join([HEADER, *(f"7,1,d,{n}" for n in sales)])
    )
    options = {"data_dir": "unused", "csv_folder": str(tmp_path)}
    ingested_df = export_jobs.store_sales_ingest(spark, **options)
    assert sorted(collect_tuples(ingested_df.select("store_id", "sales_amount"))) == [
        (7, n) for n in sales
    ]
    [outlier] = export_jobs.store_sales_outlier_report(spark, **options).collect()
    assert outlier.file_name.endswith("april.csv") and outlier.sales_amount == 500


def test_quote_files_with_extra_columns_keep_all_expected_fields(spark, tmp_path):
    header = "Date,Ticker,Open,High,Low,Close,Volume,Adj Close"
    text = "\n".join(
        [header, '2024-01-02,"A,1",1,2,3,4,5,6.5', "2024-01-03,A,1,2,3,4,5,7.5"]
    )
    index_rows = [(date(2024, 1, day), *[None] * 5, float(day)) for day in (2, 3)]
    data_dir = write_tables(
        tmp_path, {"quote_files": [("^A B+", text)], "index_quotes": index_rows}
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "^A B+.csv").write_text(text)
    expected = [
        ("^A B+", date(2024, 1, day), 1, 2, 3, 4, 5, day + 4.5) for day in (2, 3)
    ]
    for csv_folder in None, str(tmp_path / "csv"):
        assert (
            sorted(collect_tuples(quote_files_load(spark, data_dir, csv_folder)))
            == expected
        )
        report = stock_dependence_report(spark, data_dir, csv_folder).first()
        assert (report.complete_rows, report.pearson) == (2, pytest.approx(1))


@pytest.mark.parametrize("others", [[], [("B", "Date,Open,High,Low\nx,n/a,n/a,n/a")]])
def test_quote_files_are_parsed_independently(spark, tmp_path, others):
    files = [("A", "Date,Open,High,Low,Close\n2024-01-02,1.5d,0x1p3,2f,1e1"), *others]
    df = quote_files_load(spark, write_tables(tmp_path, {"quote_files": files}))
    expected = [("A", date(2024, 1, 2), None, None, None, 10, None, None)]
    assert collect_tuples(df.filter("symbol = 'A'")) == expected
