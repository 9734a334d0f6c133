import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_corpus_df,
    make_documents_df,
    prose,
    stored,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.side_by_side


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed, words).upper().replace(" ", "$$$ ")


TRAINING_DOCS = [
    (doc_id, (prose if doc_id % 4 else junk)(doc_id, 150)) for doc_id in range(80)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, TRAINING_DOCS * 2 + [(None, "x"), (90, None), (91, "")], clashing=True
    )
    labels = LABELS * 2 + [(None, 1), (1, None), (2, 7), (90, 1), (91, 0), (999, 0)]
    return train_quality_model(
        docs_df, make_corpus_df(spark, "labels", labels, clashing=True)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    labels = dict(stored(corpus_dir, "labels", "doc_id", "quality"))
    held_out_rows = collect_rows(
        queries.quality_scores(spark, str(corpus_dir))
        .filter("held_out")
        .select("doc_id", "score", "predicted")
    )
    y_true, scores, y_pred = np.array(
        [(labels[doc_id], *rest) for doc_id, *rest in held_out_rows if doc_id in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.1
    assert (
        abs(scores.mean() - y_true.mean()) < 0.02
        and ((scores - y_true) ** 2).mean() < 0.02
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    baseline_rows = collect_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, documents=TRAINING_DOCS, labels=LABELS)
        )
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline_rows if is_held_out}
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in LABELS
    ]
    assert held_out_ids
    assert_rows_equal(
        queries.quality_scores(
            spark,
            write_corpus(tmp_path, documents=TRAINING_DOCS, labels=flipped_labels),
        ),
        baseline_rows,
    )


def test_handles_edge_case_rows(spark, model):
    clean_text = prose(500, 100)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, f"{clean_text} {junk(501, 200_000)}"),
    ]
    docs_df = make_documents_df(spark, edge_cases, clashing=True)
    scores = dict(collect_rows(score_quality(docs_df, model).select("doc_id", "score")))
    assert (
        scores[1] == scores[2] == 0
        and scores[3] == scores[None] > 0.9
        and scores[4] < 0.1
    )
    assert_other_columns_preserved(score_quality(docs_df, model), "score")
    assert_rows_equal(
        filter_by_quality(docs_df, model, 0.3).select("doc_id", "score"),
        [(3, "mine"), (3, "mine"), (None, "mine")],
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.8), ([(0, 0), (4, 0)], 0.25)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, TRAINING_DOCS)
    prior_model = train_quality_model(docs_df, make_corpus_df(spark, "labels", labels))
    assert_rows_equal(
        score_quality(docs_df, prior_model).select("score").distinct(), [(score,)]
    )
