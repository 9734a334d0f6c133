"""Tests for the named corpus queries and the pipeline, using a sample corpus and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    prose,
    stored,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_pipeline_applies_all_stages(spark, folder):
    output_rows = collect_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "text", "shard", "slot")
    )
    high_quality_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            queries.quality_scores(spark, folder)
            .filter("predicted = 1")
            .select("doc_id")
        )
    }
    docs = [
        row
        for row in stored(folder, "documents", "doc_id", "text")
        if row[0] in high_quality_ids
    ]
    deduplicated_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force.near_duplicate_groups(docs, 80)
        if is_kept
    }
    benchmark_items = [item for (item,) in stored(folder, "benchmark", "text")]
    clean_ids = {
        doc_id
        for doc_id, text in docs
        if doc_id in deduplicated_ids
        and not any(item in text for item in benchmark_items)
    }
    copy_counts = Counter(doc_id for doc_id, *_ in output_rows)
    assert set(copy_counts) <= clean_ids < deduplicated_ids < high_quality_ids and len(
        copy_counts
    ) > 0.8 * len(clean_ids)
    assert set(copy_counts.values()) == {1, 2} and len(
        {row[2:] for row in output_rows}
    ) == len(output_rows)


@pytest.mark.parametrize("query", [corpus_pipeline.run, *queries.QUERIES])
def test_empty_tables_yield_no_rows(spark, tmp_path, query):
    assert not query(spark, write_corpus(tmp_path)).collect()


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality", [None, 3, 3, 4, 5]),
        ("near_duplicates", [None, None, 1, 2, 3, 5]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4]),
        # Source "a" has the highest weight but few words, so it appears twice. The long text gets the remaining budget.
        ("mixing", [None, None, 1, 2, 3, 3, 4] * 2 + [5]),
        ("sharding", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, ids):
    text, benchmark_item = prose(1, 300), prose(2, 30)
    edge_cases = [
        (None, None),
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, None, "a") for row in edge_cases]
        + [(5, f"{prose(3, 100_000)} {benchmark_item}")],
        clashing=True,
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, benchmark_item)])
    )
    assert result_df.columns == [
        *queries.COLUMNS["documents"],
        *(["shard", "slot"] if stage == "sharding" else []),
    ]
    id_counts = Counter(row[0] for row in collect_rows(result_df))
    assert (
        id_counts == Counter(ids)
        or stage == "mixing"
        and id_counts == Counter([*ids, 5])
    )


def test_shard_manifest_reports_size_and_checksum_per_document(spark, folder):
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in stored(folder, "documents", "doc_id", "text")
    ]
    manifest_df = queries.shard_manifest(spark, folder).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert_rows_equal(
        manifest_df,
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_docs
        ],
    )


def test_repeated_passages(spark, folder):
    docs = stored(folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, retained_bytes, num_spans), (_, text) in zip(
            brute_force.remove_repeated_spans(docs, 50), docs
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_near_duplicate_components(spark, folder):
    expected = brute_force.near_duplicate_groups(
        stored(folder, "documents", "doc_id", "text"), 85
    )
    assert_rows_equal(queries.near_duplicate_components(spark, folder), expected)


def test_page_articles(spark, folder):
    def extract_article(page: str) -> str:
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = stored(folder, "pages", "page_id", "url", "html")
    expected = [
        (*row, extract_article(page), len(extract_article(page)))
        for *row, page in pages
    ]
    assert_rows_equal(queries.page_articles(spark, folder), expected)


def test_source_mix_targets_sum_to_150_percent_of_corpus_size(spark, folder):
    rows = collect_rows(
        queries.source_mix(spark, folder).select(
            "source", "source_size", "target", "size", "taken"
        )
    )
    targets = {source: target for source, _, target, *_ in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row[3] for row in rows))
    assert all(
        target <= 2 * source_size and sampled_size in (0, size, 2 * size)
        for _, source_size, target, size, sampled_size in rows
    )


def test_benchmark_leaks_cli(spark, folder, tmp_path):
    docs = stored(folder, "documents", "doc_id", "text")
    benchmark_items = stored(folder, "benchmark", "text")
    leak_counts = {
        doc_id: sum(item in text for (item,) in benchmark_items)
        for doc_id, text in docs
    }
    assert any(leak_counts.values())
    main(["benchmark_leaks", "--input", folder, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        [(doc_id, n > 0, n, 0 if n else None) for doc_id, n in leak_counts.items()],
    )
