from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.shards import interleave_shards, write_shards
from tests.llm.corpus import assert_other_columns_preserved, make_documents_df
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

pytestmark = pytest.mark.side_by_side

SOURCES = ["hot"] * 700 + ["middle"] * 250 + [None] * 43 + ["rare"] * 7
MIXED_SOURCE_DOCS = [
    (doc_id, "the same text", None, source) for doc_id, source in enumerate(SOURCES)
]


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert (
        len(slots_by_shard) == num_shards and max(shard_sizes) - min(shard_sizes) <= 1
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    sharded_df = interleave_shards(make_documents_df(spark, MIXED_SOURCE_DOCS), 7)
    assert_balanced_and_contiguous(sharded_df, 7)
    for subset_df, fraction in (
        (sharded_df, 1 / 7),
        (sharded_df.where("slot < 70"), 0.07),
    ):
        row_counts = Counter(collect_rows(subset_df.select("shard", "source")))
        for source, total in Counter(SOURCES).items():
            assert all(
                abs(row_counts[shard, source] - total * fraction) < 2.5
                for shard in range(7)
            )
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in get_physical_plan(sharded_df).split("(1)")[0]
    ]


def test_order_depends_on_seed_not_partitioning(spark):
    baseline_rows = sorted(
        collect_rows(interleave_shards(make_documents_df(spark, MIXED_SOURCE_DOCS), 7))
    )
    assert_rows_equal(
        interleave_shards(
            make_documents_df(spark, MIXED_SOURCE_DOCS[::-1]).repartition(5), 7
        ),
        baseline_rows,
    )
    assert (
        sorted(
            collect_rows(
                interleave_shards(
                    make_documents_df(spark, MIXED_SOURCE_DOCS), 7, seed=1
                )
            )
        )
        != baseline_rows
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    edge_cases = [(None,) * 5] * 2 + [
        (1, "", "en", None, 0),
        (1, None, "", None, 0),
        (2, "long " * 500_000, None, "a", 1),
    ] * 2
    sharded_df = interleave_shards(
        make_documents_df(spark, edge_cases, clashing=True).selectExpr(
            "*", "map(1, 2) AS extras"
        ),
        24,
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "lang", "source", "n_chars"), edge_cases
    )
    assert_balanced_and_contiguous(sharded_df, 24)
    assert_other_columns_preserved(sharded_df, "shard", "slot")


def test_distributes_heavily_duplicated_row_across_all_shards(spark):
    sharded_df = interleave_shards(
        spark.range(75_000).selectExpr("least(id, 50000) AS doc_id", "'a' AS source"), 5
    )
    assert_balanced_and_contiguous(sharded_df, 5)
    assert all(
        4700 < copies < 5300
        for _, copies in collect_rows(
            sharded_df.where("doc_id = 50000").groupBy("shard").count()
        )
    )


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    write_shards(
        interleave_shards(make_documents_df(spark, MIXED_SOURCE_DOCS), 2),
        str(tmp_path / "out"),
        rows_per_file=200,
    )
    files = sorted(tmp_path.glob("out/shard=1/part=*/*.parquet"))
    assert len(files) == 3
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(500))
