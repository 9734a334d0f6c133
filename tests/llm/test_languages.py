import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.languages import (
    CrossParser,
    identify_languages,
    build_suffix_automaton,
    train_language_models,
)
from tests.llm.brute_force import count_greedy_phrases
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    prose,
    stored,
)
from tests.support import assert_rows_equal, collect_rows

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ku ta ti tu".split(),
    "bb": "ak ik uk tat ast str".split(),
    "cc": "да но ли 山 水".split(),
}


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_suffix_automaton_phrase_count_matches_brute_force(sample, text):
    padded_bytes = np.frombuffer(text.encode().ljust(64, b"\0"), np.uint8)
    phrase_counts = CrossParser(build_suffix_automaton(sample.encode())).phrases(
        padded_bytes[None]
    )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text.encode(), sample.encode())
    ]


@pytest.mark.side_by_side
def test_held_out_accuracy(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    labels = dict(stored(corpus_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(
        queries.document_languages(spark, str(corpus_dir)).filter("held_out")
    )
    assert (
        np.mean(
            [
                labels[doc_id] == predicted_lang
                for doc_id, _, predicted_lang, _ in predictions
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


@pytest.mark.side_by_side
def test_handles_edge_case_rows(spark):
    training_rows = [
        (None, prose(seed, 200, syllables), name)
        for name, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(5)
    ]
    training_rows += training_rows + [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "unlabelled", None),
    ]
    models = train_language_models(
        make_documents_df(spark, training_rows, clashing=True), sample_bytes=2000
    )
    assert [(model.name, model.sample_bytes) for model in models] == [
        (name, 2000) for name in SYLLABLES_BY_LANGUAGE
    ]

    aa_text = prose(9, 30, SYLLABLES_BY_LANGUAGE["aa"])
    cc_text = prose(9, 30, SYLLABLES_BY_LANGUAGE["cc"])
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 + 3_4 ½"),
        (None, aa_text.upper(), "bb"),
        (4, cc_text),
        (4, cc_text),
    ]
    edge_cases += [
        (5, f"{aa_text * 50} {prose(9, 300_000, SYLLABLES_BY_LANGUAGE['bb'])}")
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, edge_cases, clashing=True), models
    )
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "aa", 1),
        (4, "cc", 1),
        (4, "cc", 1),
        (5, "bb", 1),
    ]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 3)"), expected
    )
    assert_other_columns_preserved(predictions_df, "lang_pred", "score")


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("names", "guess"), [(["zz", "yy"], ("yy", 0.5)), ([], ("und", 0.0))]
)
def test_breaks_ties_alphabetically_and_returns_und_without_models(spark, names, guess):
    models = train_language_models(
        make_documents_df(spark, [(1, "the same sample", name) for name in names])
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "a sample")]), models
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [guess])


@pytest.mark.side_by_side
def test_trains_model_when_all_documents_are_duplicates(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'always the same' AS text", "'aa' AS lang"
    )
    assert [model.name for model in train_language_models(duplicates_df)] == ["aa"]
