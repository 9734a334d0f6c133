"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row count rank at copy cell stratum shard slot size target copies weight document score leaks spans kept "
    "text_hash bucket leader component_id label lot place n_tokens lang_pred vector node _shard a.b"
).split()

_SYLLABLES = "ba be di do fa gu ka ke li lo ma mi no nu pa ri so ta tu vé zo".split()


def prose(seed: int, words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_arrow_table(name: str, records: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], record)) for record in records],
        pa.schema(SCHEMAS[name]),
    )


def make_corpus_df(spark, name: str, records: list[tuple], clashing: bool = False):
    table = make_arrow_table(name, records)
    for column in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(
            column, pa.array(["mine"] * len(records), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark, records: list[tuple], clashing: bool = False):
    return make_corpus_df(spark, "documents", records, clashing)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored(folder, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_other_columns_preserved(result, *overwritten_cols: str) -> None:
    """Assert that each conflicting column appears exactly once and that only ``overwritten_cols`` have changed."""
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert {
        name
        for name in CONFLICTING_COLUMNS
        if table[name].to_pylist() != ["mine"] * len(table)
    } == set(overwritten_cols)
