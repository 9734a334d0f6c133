from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.mixing import (
    Mixture,
    assign_copy_counts,
    cyclic_weights,
    mix_corpus,
    named_weights,
    compute_source_targets,
)
from tests.llm.corpus import assert_other_columns_preserved, make_documents_df
from tests.support import assert_rows_equal, collect_rows, table

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        # Sources sort by code point as B, a, c, null, so the weights are 5, 2, 1, 5.
        (0.013, [5, 2, 1, 5]),
        # Sources B and null hit their caps immediately; source a only after their excess is redistributed.
        (1.5, [20, 600, 800, 80]),
        (3.0, [20, 600, 1300, 80]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    source_sizes = [("B", 10), ("a", 300), ("c", 650), (None, 40)]
    mixture = Mixture(cyclic_weights([5, 2, 1]), budget, max_repeats=2)
    targets_df = compute_source_targets(
        table(spark, "source source_size", source_sizes), mixture
    )
    assert_rows_equal(
        targets_df,
        [(*row, float(target)) for row, target in zip(source_sizes, targets)],
    )


def test_copy_counts_are_floor_or_ceil_of_rate_and_meet_target(spark):
    records = [
        (doc_id, "word " * (1 + doc_id % 7), None, "abc"[doc_id % 3])
        for doc_id in range(6300)
    ]
    mixture = Mixture(named_weights({"a": 9, "b": 1}))
    assignments = collect_rows(
        assign_copy_counts(make_documents_df(spark, records), mixture).select(
            "doc_id", "source", "size", "copies"
        )
    )
    for source_name, rate, expected_counts in (
        ("a", 2.7, {2, 3}),
        ("b", 0.3, {0, 1}),
        ("c", 0, {0}),
    ):
        source_rows = [
            (size, copies)
            for _, source, size, copies in assignments
            if source == source_name
        ]
        assert {copies for _, copies in source_rows} == expected_counts
        assert sum(
            size * copies for size, copies in source_rows
        ) / 8400 == pytest.approx(rate, abs=0.04)
    output_counts = Counter(
        row[0]
        for row in collect_rows(
            mix_corpus(make_documents_df(spark, records[::-1]), mixture)
        )
    )
    assert output_counts == {
        doc_id: copies for doc_id, _, _, copies in assignments if copies
    }


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, None),
        (1, ""),
        (2, "a\tb\x0bc\xa0d\n"),
        (2, "a\tb\x0bc\xa0d\n"),
    ]
    edge_cases += [(3, "x " * 400_000), (4, " ", None, "b")]
    docs_df = make_documents_df(spark, edge_cases, clashing=True)
    mixture = Mixture(cyclic_weights([1]), budget=2)
    copy_counts_df = assign_copy_counts(docs_df, mixture)
    expected = [
        (None, 0, 2),
        (1, 0, 2),
        (2, 3, 2),
        (2, 3, 2),
        (3, 400_000, 2),
        (4, 0, 0),
    ]
    assert_rows_equal(copy_counts_df.select("doc_id", "size", "copies"), expected)
    assert_other_columns_preserved(copy_counts_df, "size", "target", "copies")
    assert_other_columns_preserved(mix_corpus(docs_df, mixture))


def test_supports_custom_size_column(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "x", None, "a", 10), (2, "x", None, "b", 30), (3, "x", None, "b", None)],
    )
    mixed_df = mix_corpus(
        docs_df, Mixture(cyclic_weights([1]), budget=1.5), size=F.col("n_chars")
    )
    assert_rows_equal(mixed_df.select("doc_id"), [(1,), (1,), (1,), (2,), (3,)])
