"""Test that publishing exposes a table's current rows as plain Parquet. All data is synthetic."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import Stopped, assert_rows, utc_time, create_df
from wickline.plans import publishing

FIRST = ("A", 1.0, utc_time("00:00"))
SECOND = ("B", 2.0, utc_time("00:01"))


@pytest.fixture
def ticks(spark, warehouse):
    warehouse.ticks.append(create_df(spark, "ticks", [FIRST]))
    return warehouse.ticks


@pytest.fixture
def publish(ticks, tmp_path):
    def publish_and_read():
        publishing.publish(ticks, str(tmp_path), "ticks")
        return pq.read_table(tmp_path / "ticks")

    return publish_and_read


def test_publish_after_append_preserves_existing_files(spark, ticks, publish, tmp_path):
    assert_rows(publish(), [FIRST])
    files = set(tmp_path.glob("ticks/*.parquet"))
    ticks.append(create_df(spark, "ticks", [FIRST, SECOND]))
    for _ in range(2):
        assert_rows(publish(), [FIRST, FIRST, SECOND])
    assert files < set(tmp_path.glob("ticks/*.parquet"))


def test_publish_after_replace_swaps_output_and_retains_previous_version(
    spark, ticks, publish, tmp_path
):
    publish()
    ticks.replace(create_df(spark, "ticks", [SECOND]))
    assert_rows(publish(), [SECOND])
    (previous_dir,) = tmp_path.glob("_previous/*")
    assert_rows(pq.read_table(previous_dir), [FIRST])


@pytest.mark.parametrize("change", ["append", "replace"])
def test_publish_recovers_from_failure_after_first_move(spark, ticks, publish, change):
    publish()
    getattr(ticks, change)(create_df(spark, "ticks", [SECOND]))
    original_move = publishing.move

    def move_then_fail(*args):
        original_move(*args)
        raise Stopped

    with mock.patch.object(publishing, "move", move_then_fail), pytest.raises(Stopped):
        publish()
    assert_rows(publish(), [FIRST, SECOND] if change == "append" else [SECOND])


def test_publish_does_not_overwrite_unmanaged_directory(publish, tmp_path):
    (tmp_path / "ticks").mkdir()
    (tmp_path / "ticks" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish()
    assert (tmp_path / "ticks" / "notes.txt").read_text() == "mine"
