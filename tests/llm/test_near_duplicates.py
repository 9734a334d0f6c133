import random

import numpy as np
import pytest

from shoptrail.llm import near_duplicates
from shoptrail.llm.min_max_hash import MinMaxHasher, SimilaritySettings
from shoptrail.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support import assert_rows_equal

TEXT, LONG = prose(1, 200), prose(2, 150_000)
EDGE_CASE_DOCS = [
    (None, TEXT),
    (None, TEXT),
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "Few\tWORDS"),
    (6, "few words "),
]
EDGE_CASE_DOCS += [
    (7, "É"),
    (8, "é"),
    (9, TEXT),
    (9, TEXT),
    (10, TEXT),
    (11, LONG),
    (12, replace_random_words(LONG, 1, 100)),
]


def make_numbered_words(start: int, num_shingles: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + num_shingles + 4))


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    settings = SimilaritySettings()
    signature_matches = []
    hasher = MinMaxHasher(settings)
    for start in range(0, 40_000, 100):
        left_shingles, right_shingles = (
            settings.shingles(make_numbered_words(offset, 40).encode())
            for offset in (start, start + 10)
        )
        signature_matches.append(
            hasher.signature(left_shingles) == hasher.signature(right_shingles)
        )
    min_hash_matches, max_hash_matches = np.split(
        np.array(signature_matches), 2, axis=1
    )
    assert (min_hash_matches.mean(), max_hash_matches.mean()) == pytest.approx(
        (0.6, 0.6), abs=0.01
    )
    assert (
        np.mean(signature_matches, axis=1).var()
        < 0.6 * min_hash_matches.mean(axis=1).var()
    )


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    records = [
        (9, make_numbered_words(0, 100)),
        (8, make_numbered_words(0, 85)),
        (7, make_numbered_words(0, 73)),
    ]
    records += [(20, make_numbered_words(500, 100)), (21, make_numbered_words(500, 84))]
    expected = [
        (9, 100, 7, False),
        (8, 85, 7, False),
        (7, 73, 7, True),
        (20, 100, 20, True),
        (21, 84, 21, True),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            make_documents_df(spark, records), SimilaritySettings(85)
        ),
        expected,
    )


@pytest.mark.side_by_side
def test_handles_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, EDGE_CASE_DOCS, clashing=True)
    )
    expected = (
        brute_force.near_duplicate_groups(EDGE_CASE_DOCS[2:], 80)
        + [(9, 196, 9, True)]
        + [(None, 196, None, True)] * 2
    )
    assert_rows_equal(groups_df, expected)


@pytest.mark.side_by_side
def test_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_DOCS, clashing=True)
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, None, 1, 2, 3, 4, 5, 7, 8, 9, 11)],
    )
    assert_other_columns_preserved(deduplicated_df)


@pytest.mark.side_by_side
def test_large_near_duplicate_cluster_forms_one_group(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{prose(3, 80)} ', least(id, 4000)) AS text"
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs_df).groupBy("component_id").count(), [(0, 6000)]
    )


def test_finds_duplicate_pairs_across_tiles(spark, monkeypatch):
    """Find all near-duplicate pairs among heavily overlapping documents when tiles hold few besides their leader."""
    rng, records = random.Random(4), []
    for pair_id in range(40):
        text = f"{TEXT} {prose(100 + pair_id, rng.randint(15, 40))}"
        records += [text, replace_random_words(text, pair_id, rng.randint(1, 4))]
    records = list(zip(rng.sample(range(1000), len(records)), records))
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 3)
    # Using few permutations gives short LSH bands, which put all documents in the same buckets.
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, records), SimilaritySettings(85, permutations=4)
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(records, 85))
