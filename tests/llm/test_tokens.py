import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from shoptrail.llm.batches import batch_by_size
from shoptrail.llm.tokens import count_tokens
from tests.llm.corpus import assert_other_columns_preserved, make_documents_df, prose
from tests.support import assert_rows_equal

# Synthetic text fragments that are hard to split: whitespace runs, special tokens, combining marks and rare scripts.
EDGE_CASE_FRAGMENTS = [" ", " ", "   ", "\n", "\t", "▁", "<s>", "<|endoftext|>"]
EDGE_CASE_FRAGMENTS += ["the", "ing", "'s", "é", "é", "山水", "🙂", "12", "."]


def count_reference_tokens(tokenizer_path: Path, texts: list[str]) -> list[int]:
    if tokenizer_path.suffix == ".model":
        return [
            len(token_ids)
            for token_ids in sentencepiece.SentencePieceProcessor(
                model_file=str(tokenizer_path)
            ).encode(texts)
        ]
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize(("segment_chars", "longest"), [(2, 1000), (4096, 120_000)])
def test_segmented_token_counts_match_full_text_counts(
    spark, name, segment_chars, longest
):
    rng = random.Random(1)
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 60)))
        for _ in range(400)
    ]
    records = [
        *enumerate([*texts, None, "", " " * 5000, "a" * 5000, prose(1, longest)]),
        (None, "x"),
        (None, "x"),
    ]
    token_counts_df = count_tokens(
        make_documents_df(spark, records, clashing=True),
        str(tokenizer_path),
        segment_chars=segment_chars,
    )
    doc_ids, texts = zip(*records)
    assert_rows_equal(
        token_counts_df.select("doc_id", "n_tokens"),
        zip(
            doc_ids,
            count_reference_tokens(tokenizer_path, [text or "" for text in texts]),
        ),
    )
    assert_other_columns_preserved(token_counts_df, "n_tokens")


def test_batches_by_byte_size_and_preserves_order():
    texts = [b"x" * size for size in (400, 400, 400, 5000, 0, 0)]
    sizes = [
        [len(text) for text in batch] for batch in batch_by_size(texts, limit=1000)
    ]
    assert sizes == [[400, 400], [400], [5000], [0, 0]]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")
