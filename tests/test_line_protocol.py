"""Test that metric points round-trip through the line protocol export."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import EPOCH, assert_rows, utc_time, collect_rows, write_dataset
from wickline.queries.monitoring import export_metric_lines


def split(text, separator):
    return re.findall(rf"(?:\\.|[^\\{separator}])+", text)


def unescape(text):
    return re.sub(
        r"\\(.)", lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]), text
    )


def parse(line):
    series, fields, nanoseconds = split(line, " ")
    measurement, *tags = split(series, ",")
    field_pairs = (split(field, "=") for field in split(fields, ","))
    return (
        unescape(measurement),
        [tuple(map(unescape, split(tag, "="))) for tag in tags],
        [(unescape(name), int(value.removesuffix("i"))) for name, value in field_pairs],
        EPOCH + timedelta(microseconds=int(nanoseconds) // 1000),
    )


def assert_round_trip(spark, data_dir):
    expected = []
    for name, tags, fields, time in collect_rows(
        pq.read_table(f"{data_dir}/metric_points.parquet")
    ):
        if values := sorted(field for field in fields or [] if field[1] is not None):
            expected.append(
                (name, sorted(tag for tag in tags or [] if tag[1]), values, time)
            )
    lines = collect_rows(export_metric_lines(spark, data_dir))
    assert sorted(parse(line) for (line,) in lines) == sorted(expected)


def test_line_protocol_format(spark, tmp_path):
    point = (
        "m",
        {"zone": "a b", "host": "h"},
        {"y": -2, "x": 1},
        utc_time("1970-01-01", 1.5),
    )
    lines = export_metric_lines(spark, write_dataset(tmp_path, metric_points=[point]))
    assert collect_rows(lines) == [(r"m,host=h,zone=a\ b x=1i,y=-2i 1500000000",)]


@pytest.mark.parametrize("dataset", ["typical", "rough", "empty"])
def test_dataset_round_trip(spark, datasets, dataset):
    assert_round_trip(spark, datasets[dataset])


def test_special_characters_and_extreme_timestamps_round_trip(spark, tmp_path):
    texts = ["a b", "a,b", "a=b", "a\\", "\\n", "a\nb\r", "$0", "é😀"]
    times = [utc_time("0001-01-02"), utc_time("9999-12-30")]
    points = [
        (text, {text: text}, {text: 2**63 - 1}, time)
        for text in texts
        for time in times
    ]
    assert_round_trip(spark, write_dataset(tmp_path, metric_points=points))


def test_incremental_export_writes_only_new_points_and_reports_invalid_ones(
    spark, warehouse, tmp_path
):
    invalid_points = {
        "reads as a comment": ("#m", None, {"x": 1}),
        "no measurement": ("", None, {"x": 1}),
        "empty name": ("m", {"": "a"}, {"x": 1}),
        "no value": ("m", None, {"x": None}),
    }
    points = [(*point, EPOCH) for point in invalid_points.values()]
    output_dir = str(tmp_path / "lines")
    for value in (1, 2):
        points.append(("m", None, {"x": value}, EPOCH))
        data_dir = write_dataset(tmp_path / "data", metric_points=points)
        lines = export_metric_lines(spark, data_dir, output_dir, warehouse.root)
        assert collect_rows(lines) == [(f"m x={value}i 0",)]
    assert_rows(spark.read.text(output_dir), [("m x=1i 0",), ("m x=2i 0",)])
    assert_rows(
        warehouse.table("unexported_points").read().select("reason"),
        list(zip(invalid_points)),
    )
