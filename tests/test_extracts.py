"""Tests for CSV parsing and writing typed extracts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from rivalgauge.functions.csv_text import csv_fields, csv_header, csv_records
from rivalgauge.operators.extracts import cast_to_extract_types, without_nan
from rivalgauge.plans import extracts
from rivalgauge.plans.layout import extract_table
from rivalgauge.plans.steps.dashboards import match_date_rules
from rivalgauge.sources.csv_datasets import read_records
from rivalgauge.sources.folders import Folder
from rivalgauge.sources.tables import local_table, read_table
from tests import brute_force
from tests.support import assert_same_rows, input_rows, collect_rows, stored


@pytest.fixture
def columns(inputs):
    """Return `(project, dataset, column, values, has_date_rule)` for every CSV column."""
    rules = input_rows(inputs, "date_rules")
    return [
        (*dataset, name, values, brute_force.has_date_rule(rules, *dataset, name))
        for dataset, column_values in brute_force.datasets(
            input_rows(inputs, "csv_files")
        ).items()
        for name, values in column_values.items()
    ]


def split(spark, texts):
    content = col("content")
    df = local_table(spark, [{"content": text} for text in texts], "content string")
    return collect_rows(
        df.select(transform(csv_records(content), csv_fields), csv_header(content))
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*'a ,,"""\\#é\n', "\r\n"])).map("".join), min_size=40
    )
)
def test_csv_parsing_matches_standard_csv_reader(spark, texts):
    expected = [brute_force.parse_csv_records(text) for text in texts]
    assert split(spark, texts) == [
        (records, next(iter(records), None)) for records in expected
    ]


def test_long_fields_and_wide_records_are_not_truncated(spark):
    records = [['a"\n' * 100_000, "b"], ['"'] * 20_000]
    text = "\n".join(
        ",".join('"' + field.replace('"', '""') + '"' for field in r) for r in records
    )
    assert split(spark, [text]) == [(records, records[0])]


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    assert split(spark, ["a\rb,c\r\n\r"]) == [([["a\rb", "c"], ["\r"]], ["a\rb", "c"])]


def test_csv_scan_returns_one_row_per_cell(spark, inputs):
    expected = []
    for file in input_rows(inputs, "csv_files"):
        is_csv = file["file_name"].endswith(".csv")
        records = brute_force.parse_csv_records(file["content"]) if is_csv else []
        for record_no, record in enumerate(records[1:], 1):
            for column_no, name in enumerate(records[0], 1):
                value = "".join(record[column_no - 1 : column_no]) or None
                expected.append((file["file_id"], record_no, column_no, name, value))
    assert_same_rows(extracts.csv_scan(spark, inputs), expected)


def test_date_coercion_is_all_or_nothing_per_column(spark, inputs, columns):
    expected = []
    for *column_key, values, has_date_rule in columns:
        if has_date_rule:
            non_empty = list(filter(None, values))
            invalid = [value for value in non_empty if not brute_force.as_date(value)]
            dates = [] if invalid else list(map(brute_force.as_date, non_empty))
            stats = (
                min(invalid, default=None),
                min(dates, default=None),
                max(dates, default=None),
            )
            expected.append(
                (*column_key, not invalid, len(non_empty), len(invalid), *stats)
            )
    assert {row[3] for row in expected} == {True, False}
    assert_same_rows(extracts.coerce_dates(spark, inputs), expected)
    assert_same_rows(match_date_rules(spark, inputs), [row[:3] for row in expected])


def test_extracts_contain_all_records_with_inferred_types(
    spark, inputs, columns, output
):
    metadata, datasets = [], {}
    for project, dataset, name, values, has_date_rule in columns:
        column_type, typed = brute_force.infer_and_cast_column(values, has_date_rule)
        metadata.append(
            (project, dataset, name, column_type, len(typed), typed.count(None))
        )
        datasets.setdefault((project, dataset), {})[name] = typed
    assert_same_rows(extracts.csv_to_typed_extracts(spark, inputs, output), metadata)
    for dataset, expected in datasets.items():
        written = pq.read_table(extract_table(Folder(spark, output), *dataset).path)
        names = [name.rstrip("_") for name in written.column_names]
        assert sorted(names) == sorted(expected)
        assert_same_rows(written, zip(*(expected[name] for name in names)))
    messages = [row for row in stored(output / "extract_columns") if row["message"]]
    assert len(messages) == sum(column[-1] for column in columns)
    for row in messages:
        assert row["message"].startswith("converted") == (row["column_type"] == "date")


def test_type_inference_edge_cases_in_date_rule_columns(spark, tables):
    bad_dates = [
        "2025-02-29",
        "2025-04-31",
        "2025-1-1",
        "2025-13",
        "0000-01-01",
        "2025-01-01 ",
    ]
    bad_timestamps = ["2025-01-01 24:00:00", "2025-01-01 00:00", "2025-01-01T00:00:00"]
    non_numeric = [
        " 1",
        "1\n",
        "1d",
        "0x1F",
        "1_000",
        "١",
        ".",
        "-",
        "1e",
        "truee",
        "t",
        "NA",
    ]
    fields = {
        "date": ["2024-02-29", "2025-01-01 23:59:59", "2025-12", "20240229"],
        "bigint": [
            "20250229",
            "202501",
            "2025",
            "-9223372036854775808",
            "0" * 30 + "7",
        ],
        "double": ["-9223372036854775809", "123e-4", "1.", "-.5E+3", "-inf", "nan"],
        "boolean": ["TRUE", "fAlSe"],
        "string": bad_dates + bad_timestamps + non_numeric,
    }
    cases = [
        (text, column_type) for column_type, texts in fields.items() for text in texts
    ]
    expected = [(f"c{i}", column_type) for i, (_, column_type) in enumerate(cases)]
    header = ",".join(name for name, _ in expected)
    record = ",".join(f'"{text}"' for text, _ in cases)
    inputs = tables(
        csv_files=[(1, 1, "p", "d.csv", f"{header}\n{record}")],
        date_rules=[(name, "p", "d") for name, _ in expected],
    )
    metadata_df = extracts.csv_to_typed_extracts(spark, inputs)
    assert_same_rows(metadata_df.select("column_name", "column_type"), expected)
    coercion_df = extracts.coerce_dates(spark, inputs).select(
        "column_name", "converted"
    )
    assert_same_rows(
        coercion_df, [(name, column_type == "date") for name, column_type in expected]
    )


def test_rerun_overwrites_extract(spark, tables, output):
    for content in ("a\n1\n2\n", "b\nx\n"):
        inputs = tables(csv_files=[(1, 1, "p", "d.csv", content)], date_rules=[])
        extracts.csv_to_typed_extracts(spark, inputs, output)
    assert stored(output / "extracts" / "p" / "d") == [{"b": "x"}]


def test_job_count_is_constant_for_datasets_with_same_schema(spark, tables, output):
    def count_spark_jobs(num_datasets):
        files = [
            (n, 1, "p", f"{n}.csv", f"Part,a.b\n{n},{num_datasets}\n")
            for n in range(num_datasets)
        ]
        files += [
            (-n, 1, "empty", f"{n}.csv", "part,a.b\n")
            for n in range(1, num_datasets // 10)
        ]
        inputs = tables(csv_files=files, date_rules=[])
        job_group = f"{output} {num_datasets}"
        spark.sparkContext.setJobGroup(job_group, "")
        try:
            extracts.csv_to_typed_extracts(spark, inputs, output)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for i in range(num_datasets):
            assert stored(output / f"extracts/p/{i}") == [
                {"Part": i, "a.b": num_datasets}
            ]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(40) == count_spark_jobs(80) < 20
    empty_table = pq.read_table(output / "extracts" / "empty" / "7")
    assert (empty_table.column_names, empty_table.num_rows) == (["part", "a.b"], 0)


def test_extract_cast_maps_columns_by_type_and_is_idempotent(spark):
    df = spark.sql(
        """
        SELECT 1Y AS `a.b`, 1.5 AS month, float('nan') AS c, double('inf') AS d, array(1) AS e,
               timestamp_ltz'2025-01-31 23:59:59Z' AS f, timestamp_ntz'2025-01-31 23:59:59' AS g"""
    )
    extract_df = without_nan(cast_to_extract_types(df))
    expected_types = ["bigint", "double", "double", "double", "string", "date", "date"]
    assert extract_df.dtypes == list(zip(df.columns, expected_types))
    assert collect_rows(extract_df) == [
        (1, 1.5, None, float("inf"), "[1]", *[date(2025, 1, 31)] * 2)
    ]
    assert collect_rows(without_nan(cast_to_extract_types(extract_df))) == collect_rows(
        extract_df
    )


def make_exported_datasets(spark, folder, texts):
    """Write each named CSV text as an exported dataset of project `p` and return the datasets."""
    datasets = {}
    for name, text in texts.items():
        (folder / name).mkdir()
        (folder / name / "part-0.csv").write_text(text)
        datasets["p", name] = Folder(spark, folder / name), text.partition("\n")[
            0
        ].split(",")
    return datasets


def test_export_is_scanned_once_when_sampled_types_are_correct(
    spark, tables, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            yield batch
        rows_read.add(row_count)

    def read_and_count_records(*args):
        records_df = read_records(*args)
        return records_df.mapInArrow(count_rows, records_df.schema)

    text = "day,count,note\n" + "".join(f"2025-01,{n},a{n}\n" for n in range(500_000))
    rules_df = read_table(
        spark, tables(date_rules=[("day", "p", "sales")]), "date_rules"
    )
    datasets = make_exported_datasets(spark, tmp_path, {"sales": text})
    monkeypatch.setattr(extracts, "read_records", read_and_count_records)
    metadata_df = extracts.convert_datasets(
        datasets, rules_df, Folder(spark, tmp_path / "out")
    )
    expected = [(dtype, 500_000, 0) for dtype in ("date", "bigint", "string")]
    assert_same_rows(
        metadata_df.select("column_type", "row_count", "null_count"), expected
    )
    assert rows_read.value == 500_000


def test_type_inference_includes_last_record_of_export(spark, tables, tmp_path):
    prefix = (
        "day,whole,part,flag,late,Day,whole,word\n"
        + "20250131,1,0.5,true,,x,y,z\n" * 1500
    )
    texts = {
        "same": f"{prefix}2025-02,-2,nan,FALSE,a,,,1\n",
        "wider": f"{prefix}20250231,nan,1e,1,7,,,\n",
        "refused": "day\nsoon\n" + "2025-01\n" * 1500 + "never\n",
        "empty": "day,other\n",
    }
    files = [
        (n, 1, "p", f"{name}.csv", text) for n, (name, text) in enumerate(texts.items())
    ]
    inputs = tables(csv_files=files, date_rules=[("day", "p", "e")])
    files, rules_df = (
        read_table(spark, inputs, name) for name in ("csv_files", "date_rules")
    )
    actual_dir = Folder(spark, tmp_path / "ours")
    expected_dir = Folder(spark, tmp_path / "theirs")
    metadata_df = extracts.convert_datasets(
        make_exported_datasets(spark, tmp_path, texts), rules_df, actual_dir
    )
    assert_same_rows(metadata_df, extracts.convert_files(files, rules_df, expected_dir))
    widened = extract_table(actual_dir, "p", "wider").read_table().dtypes
    assert [dtype for _, dtype in widened[:5]] == [
        "bigint",
        "double",
        "string",
        "string",
        "bigint",
    ]
    for name in texts:
        actual_df, expected_df = (
            extract_table(d, "p", name).read_table() for d in (actual_dir, expected_dir)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)
    assert not list(tmp_path.glob("ours/**/_*/**/*.parquet"))
