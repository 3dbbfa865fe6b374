"""Test reading and writing tables."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plumbline.plans.posts import post_clean_text, post_csv_round_trip
from plumbline.plans.prices import load_ticker
from plumbline.plans.sales import profile_sales_csv
from plumbline.sources.files import read_csv
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import (
    HOSPITAL_RECORDS,
    SENSOR_READINGS,
    SOCIAL_POSTS,
    STOCK_PRICES,
)
from plumbline.sources.tables import pick_value_column, read_table
from tests.support import collect_sorted_rows, write_table


def write_csv_file(directory: Path, content: str, filename: str = "input.csv") -> str:
    (directory / filename).write_bytes(content.encode())
    return str(directory / filename)


def test_single_machine_csv_gets_default_key_and_sequential_ids(spark, tmp_path):
    content = (
        "Timestamp,sensor_03,sensor_02,sensor_01,sensor_00,machine_status\r\n"
        "2023-03-12 02:00:00,4,3,2,1,1.0\r\n"
        "soon,,3,2,broken,0.5\r\n"
    )
    write_csv_file(tmp_path, content, "sensor_readings.csv")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), SENSOR_READINGS)) == [
        (0, 0, datetime(2023, 3, 12, 2), 1.0, 2.0, 3.0, 4.0, 1),
        (1, 0, None, None, 2.0, 3.0, None, None),
    ]


def test_duplicate_records_get_same_generated_id(spark, tmp_path):
    header = ",".join(list(HOSPITAL_RECORDS.columns)[1:])
    first = "1,2022-01-01,a,,50,20,1,0,5,M,0"
    second = "1,2022-01-01,,a,50,20,1,0,5,M,0"
    records_df = read_table(
        spark,
        write_csv_file(tmp_path, "\n".join([header, first, second, first])),
        HOSPITAL_RECORDS,
    )
    assert collect_sorted_rows(records_df.groupBy("record_id").count(), "count") == [
        (1,),
        (2,),
    ]


def test_fractional_nan_and_overflowing_labels_are_read_as_null(spark, tmp_path):
    labels = [0.0, 0.5, 1.0, 1.7, float("nan"), 1e30]
    pq.write_table(
        pa.table({"post_id": range(6), "text": ["x"] * 6, "label": labels}),
        tmp_path / "posts.parquet",
    )
    posts_df = read_table(spark, str(tmp_path / "posts.parquet"), SOCIAL_POSTS)
    assert [
        label for _, label in collect_sorted_rows(posts_df, "post_id", "label")
    ] == [0, None, 1, None, None, None]


def test_large_price_csv_is_read_into_multiple_partitions(spark, tmp_path):
    content = (
        "date,ticker,open,high,low,close,volume\n"
        + "2022-01-03,ABC,1.25,1.25,1.25,1.25,100\n" * 300_000
    )
    bars_df = read_table(spark, write_csv_file(tmp_path, content), STOCK_PRICES)
    assert (
        bars_df.rdd.getNumPartitions() > 1
        and bars_df.filter("volume = 100").select("bar_id").distinct().count()
        == 300_000
    )


def test_read_csv_infers_schema(spark, tmp_path):
    df = read_csv(
        spark, write_csv_file(tmp_path, "day,n,x\n2024-01-02,1,0.5\n"), infer_types=True
    )
    assert df.dtypes == [("day", "date"), ("n", "int"), ("x", "double")]


def test_load_ticker_filters_by_ticker_and_orders_by_date(spark, tmp_path):
    content = "VOLUME,Date,TICKER,open,high,low,close\n1,,A,1,1,1,NaN\n2,2022-01-04,A,1,1,1,2\n3,2022-01-03,a,1,1,1,3\n"
    bars_df = load_ticker(spark, write_csv_file(tmp_path, content), ticker="A")
    assert collect_sorted_rows(bars_df, "position", "trade_date", "close_price") == [
        (1, date(2022, 1, 4), 2.0),
        (2, None, None),
    ]
    with pytest.raises(ValueError, match="no rows .* 'B'"):
        load_ticker(spark, write_csv_file(tmp_path, content), ticker="B")


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_ticker(spark, str(tmp_path / "absent.csv"), ticker="A")
    with pytest.raises(FileNotFoundError, match="social_posts.parquet"):
        post_clean_text(spark, str(tmp_path))
    with pytest.raises(ValueError, match="low_price, volume"):
        load_ticker(
            spark, write_csv_file(tmp_path, "date,ticker,open,high,close\n"), ticker="A"
        )
    with pytest.raises(ValueError, match="required columns: label"):
        post_clean_text(spark, write_csv_file(tmp_path, "text\nhello\n"))
    with pytest.raises(ValueError, match="required columns: date"):
        profile_sales_csv(spark, write_csv_file(tmp_path, "day,sales\n"))


def test_value_column_is_detected_by_name(spark, tmp_path):
    assert pick_value_column(["unit", "total"]) == "unit"
    content = "date,unit,Net.ORDERS\n2022-01-01,x,1\n2022-01-03,x,\n2022-01-05,x,3\n2022-01-05,x,NaN\n"
    assert collect_sorted_rows(
        profile_sales_csv(spark, write_csv_file(tmp_path, content))
    ) == [(0, "Net.ORDERS", 4, 2, 2.0, date(2022, 1, 1), date(2022, 1, 5), 2, True)]


def test_csv_export_is_idempotent_and_readable_by_stdlib(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        post_csv_round_trip(spark, awkward_tables, str(tmp_path))
    exported = []
    for path in tmp_path.glob("posts.csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported += [
                (int(row["post_id"]), row["text"]) for row in csv.DictReader(file)
            ]
    posts = pq.read_table(f"{awkward_tables}/social_posts.parquet").to_pylist()
    assert sorted(exported) == sorted(
        (post["post_id"], post["text"] or "") for post in posts
    )


def test_csv_export_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows"):
        post_csv_round_trip(spark, write_table(tmp_path, SOCIAL_POSTS, []))


def test_rerun_overwrites_only_specified_tables(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write(first=spark.range(3), second=lambda: spark.range(5))
    outputs.write(first=spark.range(1))
    assert (outputs.read("first").count(), outputs.read("second").count()) == (1, 5)
    with pytest.raises(FileNotFoundError, match="saved third"):
        outputs.read("third")


def test_outputs_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    existing_paths = [
        write_csv_file(tmp_path / "folder", "mine", "notes.txt"),
        write_csv_file(tmp_path, "mine", "file"),
    ]
    for name in ("folder", "file"):
        with pytest.raises(FileExistsError):
            Outputs(spark, str(tmp_path)).keep(name, spark.range(1))
    assert [Path(path).read_text() for path in existing_paths] == ["mine", "mine"]
