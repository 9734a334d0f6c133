"""Tests for the Parquet-backed key-value store."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.sinks.key_value import TableSink
from tests.support import assert_rows_equal, table


def entries(spark, **values: str):
    return table(
        spark,
        "store_key store_field store_value",
        [("counts", *entry) for entry in values.items()],
    )


def test_last_write_wins_despite_clock_skew(spark, tmp_path, monkeypatch):
    first_writer = TableSink(spark, tmp_path, "first")
    second_writer = TableSink(spark, tmp_path, "second")
    assert_rows_equal(first_writer.read(), [])
    second_writer.put(entries(spark, a="1", b="1", c="1"))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    first_writer.remove_fields(entries(spark, a="1", b="1").drop("store_value"))
    first_writer.put(entries(spark, a="2"))
    assert_rows_equal(
        second_writer.fields(["counts"]), [("counts", "a", "2"), ("counts", "c", "1")]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda name: TableSink(spark, tmp_path).put(
                    entries(spark, **{name: "1"})
                ),
                "abcd",
            )
        )
    assert_rows_equal(
        TableSink(spark, tmp_path).read(), [("counts", name, "1") for name in "abcd"]
    )


def test_rejects_table_per_writer_layout(spark, tmp_path):
    (tmp_path / "writer-main").mkdir()
    with pytest.raises(RuntimeError, match="table per writer"):
        TableSink(spark, tmp_path)
