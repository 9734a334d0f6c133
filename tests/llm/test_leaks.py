import random
import re
from itertools import product

import pytest

from shoptrail.llm import leaks
from shoptrail.llm.leaks import LeakRule, PassageIndex, drop_contaminated, find_leaks
from tests.llm.brute_force import substring_edit_distance
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_corpus_df,
    make_documents_df,
    prose,
)
from tests.support import assert_rows_equal


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("alphabet", "hits_at_once"), [("ab", 2**20), ("ab", 10), ("abcdefgh", 2**20)]
)
def test_qgram_filter_and_banded_alignment_find_all_matches(
    alphabet, hits_at_once, monkeypatch
):
    monkeypatch.setattr(leaks, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    rule = LeakRule(passage_chars=50, edit_percent=12, min_chars=20, gram_chars=6)

    def make_random_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [make_random_text(50, 20) for _ in range(7)] + ["a" * 50]
    texts = [
        make_random_text(n % 3 * 10)
        + mutate_text(rng.choice(passages), n % 9, rng)
        + make_random_text(n % 2 * 20)
        for n in range(90)
    ]
    texts += ["", passages[0][:12], passages[0][12:], "a" * 300]
    distances = {
        (t, p): substring_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    expected = {
        (t, p): distance
        for (t, p), distance in distances.items()
        if distance <= rule.edit_budget(len(passages[p]))
    }
    assert (
        20 < len(expected) < 90
        and PassageIndex(passages, rule).search(texts) == expected
    )


def min_passage_edit_distance(item: str, text: str, rule: LeakRule) -> int | None:
    """Align every substring of the item with the text and return the best match's edit distance, or None."""
    word_spans = [word.span() for word in re.finditer(r"\S+", item)]
    matches = []
    for start in range(len(item)):
        costs = [0] * (len(text) + 1)
        for end in range(start + 1, len(item) + 1):
            prev_costs, costs = costs, [end - start]
            for pos, char in enumerate(text):
                costs.append(
                    min(
                        prev_costs[pos] + (char != item[end - 1]),
                        prev_costs[pos + 1] + 1,
                        costs[-1] + 1,
                    )
                )
            num_chars = end - start
            num_words = sum(
                start <= word_start and word_end <= end
                for word_start, word_end in word_spans
            )
            is_passage = (
                num_chars >= min(rule.passage_chars, len(item))
                or num_words >= rule.passage_words
            )
            if (
                is_passage
                and num_chars >= rule.min_chars
                and min(costs) <= rule.edit_budget(num_chars)
            ):
                matches.append(
                    (
                        num_chars > rule.deciding_chars,
                        100 * min(costs) - num_chars * rule.edit_percent,
                        min(costs),
                    )
                )
    return min(matches)[-1] if matches else None


@pytest.mark.parametrize(
    ("letters", "hits_at_once"), [("ab", 2**20), ("ab", 10), ("abcdefgh", 2**20)]
)
def test_search_matches_brute_force_for_any_offset_and_length(
    letters, hits_at_once, monkeypatch
):
    monkeypatch.setattr(leaks, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(2)
    rule = LeakRule(
        passage_chars=20, passage_words=5, edit_percent=15, min_chars=14, gram_chars=4
    )
    items = [
        prose(seed, num_words, list(letters))
        for seed, num_words in enumerate([6, 12, 18])
    ]
    # The quotes and their edits are synthetic test data.
    quotes = [
        rng.choice(items)[rng.randrange(15) :][: rng.randint(12, 60)] for _ in range(50)
    ]
    texts = [
        mutate_text(f"{prose(n, n % 3)} {quote} b", n % 8, rng)
        for n, quote in enumerate(quotes)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    distances = {
        (t, i): min_passage_edit_distance(item, text, rule)
        for (t, text), (i, item) in pairs
    }
    expected = {
        pair: distance for pair, distance in distances.items() if distance is not None
    }
    assert (
        10 < len(expected) < 100 and PassageIndex(items, rule).search(texts) == expected
    )


def test_matches_long_passage_with_all_edits_in_the_middle():
    item = prose(1, 60)
    # The text is deliberately corrupted for the test.
    texts = [
        item[15:70] + "x" * num_edits + item[70 + num_edits : 135]
        for num_edits in (9, 10)
    ]
    assert PassageIndex([item], LeakRule()).search(texts) == {(0, 0): 9}


def test_detects_partial_quotes_at_any_offset(spark):
    items = [prose(1, 60), prose(2, 28), prose(3, 40, list("chjwy"))]
    quotes = [
        (0, items[0][start : start + num_chars])
        for num_chars in (70, 120)
        for start in range(45)
    ]
    for item_id, item in enumerate(items):
        words, midpoint = item.split(), len(item) // 2
        quotes += [(item_id, item[:midpoint]), (item_id, item[midpoint:])]
        quotes += [
            (item_id, " ".join(words[start : start + 13]))
            for start in range(len(words) - 12)
        ]
    clean_texts = [
        prose(4, 300),
        items[0][20:60],
        f"{items[0][:40]} {prose(5, 30)} {items[0][40:80]}",
    ]
    texts = [
        f"{prose(6, 20)} {text} {prose(7, 20)}"
        for text in [*clean_texts, *(quote for _, quote in quotes)]
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_corpus_df(spark, "benchmark", list(enumerate(items)))
    expected = [([], [])] * len(clean_texts) + [
        ([item_id], [0]) for item_id, _ in quotes
    ]
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "leaks.item_id", "leaks.edits"
    )
    assert_rows_equal(
        leaks_df,
        [(doc_id, *leak_fields) for doc_id, leak_fields in enumerate(expected)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [(doc_id,) for doc_id in range(len(clean_texts))],
    )


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="gram_chars"):
        LeakRule(edit_percent=20)


@pytest.mark.parametrize("block_passages", [20_000, 8])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_passages):
    item, long_item = prose(1, 15), prose(2, 70)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    benchmark_df = make_corpus_df(spark, "benchmark", items, clashing=True)
    matches_by_doc = {
        (1, None): [],
        (2, ""): [],
        (3, f"too short {item[:50]} {prose(3, 50)}"): [],
        (3, item.upper().replace(" ", ",\n ")): [(1, 0), (2, 0)],
        (None, f"{item[:30]}xx{item[30:]}"): [(1, 2), (2, 2)],
        (None, "clean"): [],
        (4, f"{prose(4, 250_000)} {long_item[100:260]}"): [(None, 0)],
    }
    docs_df = make_documents_df(spark, list(matches_by_doc) * 2, clashing=True)
    leaks_df = find_leaks(docs_df, benchmark_df, block_passages=block_passages)
    expected = [
        (doc_id, [item_id for item_id, _ in matches], [n for _, n in matches])
        for (doc_id, _), matches in matches_by_doc.items()
    ]
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id", "leaks.edits"), expected * 2
    )
    assert_other_columns_preserved(leaks_df, "leaks")
    clean_df = drop_contaminated(docs_df, benchmark_df, block_passages=block_passages)
    assert_rows_equal(
        clean_df.select("doc_id", "text", "leaks"),
        [(*row, "mine") for row in matches_by_doc if not matches_by_doc[row]] * 2,
    )


def test_empty_benchmark_yields_no_leaks(spark):
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, prose(1, 50))]),
        make_corpus_df(spark, "benchmark", []),
    )
    assert_rows_equal(leaks_df.select("doc_id", "leaks"), [(1, [])])
