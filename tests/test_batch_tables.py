from datetime import date
from pathlib import Path

import pytest

from shoptrail.sinks import batch_tables
from shoptrail.sinks.batch_tables import (
    OPENING_BATCH,
    AppendTable,
    UpsertTable,
    SnapshotTable,
)
from tests.support import assert_rows_equal, get_physical_plan, count_scanned_rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def values(spark):
    def create_totals_df(**totals):
        values_sql = ", ".join(
            f"('{name}', {total}L)" for name, total in totals.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS t(name, total)"
        ).coalesce(1)

    return create_totals_df


def list_segments(table_dir: Path) -> set[str]:
    return {path.name for path in table_dir.glob("segment=*")}


def test_batch_replay_is_idempotent_and_reads_prior_state(spark, tmp_path, values):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.write(values(a=10), OPENING_BATCH)
    for _ in range(2):
        table.add(values(a=1, b=2), 0)
        table.write(values(a=10), OPENING_BATCH)
    assert_rows_equal(table.read(), [("a", 11), ("b", 2)])
    assert_rows_equal(table.read(before=0), [("a", 10)])


def test_ignores_uncommitted_write(spark, tmp_path, values):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    uncommitted_writer = (
        values(a=1).selectExpr("*", "0L AS _batch", "false AS _removed").write
    )
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(f"{tmp_path}/segment=0_0_0_x")
    assert table.last_batch() is None
    table.write(values(a=1, b=2), 0)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_rejects_write_after_checkpoint_reset(spark, tmp_path, values):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.write(values(a=1), 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.write(values(a=1), 0)


def test_compaction_preserves_data_and_limits_segment_count(
    spark, tmp_path, values, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLD_WIDTH", 2)
    UpsertTable(spark, str(tmp_path), SCHEMA, ["name"]).write(
        values(old=1, gone=1), OPENING_BATCH
    )
    previous_run_segments = list_segments(tmp_path)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    for batch_id in range(14):
        table.write(
            values(latest=batch_id),
            batch_id,
            removed=values(gone=0) if batch_id == 6 else None,
        )
    assert_rows_equal(table.read(), [("old", 1), ("latest", 13)])
    assert_rows_equal(table.read(before=13), [("old", 1), ("latest", 12)])
    assert (
        previous_run_segments < list_segments(tmp_path)
        and len(list_segments(tmp_path)) < 10
    )


def test_snapshot_table_returns_only_latest_batch(spark, tmp_path, values, monkeypatch):
    monkeypatch.setattr(batch_tables, "FOLD_WIDTH", 2)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id, name in enumerate("abc"):
        table.write(values(**{name: batch_id}), batch_id)
    assert_rows_equal(table.read(), [("c", 2)])
    assert_rows_equal(table.read(before=2), [("b", 1)])


def test_lookup_prunes_date_partitions(spark, tmp_path, as_if_large):
    table = AppendTable(
        spark, str(tmp_path), "day date, name string", order=["day"], partitioned=True
    )
    stored_df = spark.sql(
        "SELECT * FROM VALUES (DATE '2024-01-01', 'a'), (DATE '2024-01-02', 'a') AS t(day, name)"
    )
    table.write(stored_df, 0)
    matched_df = table.matching(
        stored_df.filter("day = DATE '2024-01-02'"), ["day", "name"]
    )
    assert_rows_equal(matched_df, [(date(2024, 1, 2), "a")])
    assert (
        "2024-01-02"
        in get_physical_plan(matched_df).split("PartitionFilters")[1].split("\n")[0]
    )


def test_lookup_scan_stays_bounded_as_unrelated_history_grows_tenfold(
    spark, tmp_path, as_if_large
):
    scanned_rows_per_file, keys = [], ["day", "name"]
    for num_users in (40_000, 400_000):
        table = UpsertTable(
            spark,
            str(tmp_path / str(num_users)),
            f"day date, {SCHEMA}",
            keys,
            order=keys,
        )
        history_df = spark.range(num_users).selectExpr(
            "DATE '2024-01-02' AS day",
            "format_string('é%07d', id) AS name",
            "1 AS total",
        )
        table.write(history_df, 0)
        lookup_df = history_df.filter(
            "right(name, 4) IN ('0500', '3500', '6500') AND name < 'é0040000'"
        )
        matched_df = table.matching(lookup_df, table.keys)
        assert len(matched_df.collect()) == 12
        scanned_rows_per_file.append(
            count_scanned_rows(matched_df) / len(table.read().inputFiles())
        )
    assert 0 < min(scanned_rows_per_file) and max(scanned_rows_per_file) <= 12 * 1000
