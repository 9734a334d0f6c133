import random

import pytest

from shoptrail.llm import repeats
from shoptrail.llm.batches import BATCH_BYTES
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.side_by_side


def run_and_verify(
    spark, records: list[tuple], window: int = 50, clashing: bool = False
):
    result_df = repeats.remove_repeats(
        make_documents_df(spark, records, clashing), window
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "kept", "size(spans)"),
        remove_repeated_spans(records, window),
    )
    return result_df


def test_repeated_span_boundaries(spark):
    letters = "abcdefghijklmnopqrstuvwxyABCDEFGHIJKLMNOPQRSTUVWXY"
    digits = "0123456789" * 5
    records = [
        (5, f"<{letters}> <{digits}>"),
        (6, f"({letters})"),
        (7, f"[{letters[:49]}]"),
        (8, letters + digits),
        # These two documents would form a repeated span if concatenated.
        (9, "!" * 40 + letters[:25]),
        (10, letters[25:] + "?" * 40),
    ]
    spans = dict(
        collect_rows(
            run_and_verify(spark, records)
            .select("doc_id", "spans")
            .filter("size(spans) > 0")
        )
    )
    assert spans == {6: ({"start": 1, "end": 51},), 8: ({"start": 0, "end": 100},)}


@pytest.mark.parametrize("window", [8, 13, 50, 101])
def test_matches_brute_force_on_concatenated_low_entropy_substrings(spark, window):
    rng = random.Random(window)
    source_text = "".join(
        rng.choices(["a", "é", "ab" * 20, "a" * 70], [50, 50, 1, 1], k=1500)
    )
    starts_per_doc = [
        [rng.randrange(len(source_text)) for _ in range(rng.randint(1, 5))]
        for _ in range(60)
    ]
    texts = [
        "".join(
            source_text[start : start + rng.randint(1, 3 * window)] for start in starts
        )
        for starts in starts_per_doc
    ]
    run_and_verify(spark, list(zip(rng.sample(range(-100, 100), 60), texts)), window)


def test_removes_hot_passage_with_varying_context(spark):
    passage = prose(0, 25)
    doc_ids = range(1, 2 * repeats.HOT_ANCHOR_SEGMENTS)
    run_and_verify(
        spark,
        [
            (doc_id, f"{prose(doc_id, 4)} {passage} {prose(doc_id + 10**6, 4)}")
            for doc_id in doc_ids
        ],
    )


def test_handles_edge_case_rows(spark):
    text = prose(1, 60)
    long_text = prose(2, BATCH_BYTES // 5)
    chunk_boundary_text = long_text.encode()[
        BATCH_BYTES - 40 : BATCH_BYTES + 40
    ].decode(errors="ignore")
    edge_cases = [
        (None, text),
        (None, None),
        (0, None),
        (1, ""),
        (2, "short"),
        (3, "short"),
        (2**62, text),
    ]
    edge_cases += [(4, text), (4, text)]
    edge_cases += [
        (4, replace_random_words(text, 1, 2)),
        (5, replace_random_words(text, 1, 2)),
        (5, prose(3, 9)),
        (6, prose(4, 30) * 3),
        (7, long_text),
    ]
    edge_cases += [
        (8, chunk_boundary_text),
        (9, "a" * 5000),
        (10, "a" * 77),
        (11, "\0" * 60),
        (12, "é" + "\0" * 55),
    ]
    assert_other_columns_preserved(
        run_and_verify(spark, edge_cases, clashing=True), "spans", "kept"
    )
