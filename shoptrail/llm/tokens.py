"""Count tokens in bounded memory, matching the tokenizer's count for the full text."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from shoptrail.llm.batches import Converter, batch_by_size, decode, map_texts


class _Encoder(Protocol):
    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""

    def is_boundary(self, text: str, pos: int) -> bool:
        """Return True if no token can span ``text[pos - 1]`` and ``text[pos]``, regardless of context."""


class _SentencePieceEncoder:
    """Encoder for ``.model`` files. Two characters are never merged unless adjacent in some vocabulary piece."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self._merged = {pair for piece in pieces for pair in pairwise(piece)}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def is_boundary(self, text: str, pos: int) -> bool:
        context = text[pos - 2 : pos + 2]
        escaped = context.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}")
        if context[1].isspace() or (escaped[1], escaped[2]) in self._merged:
            return False
        return self._processor.normalize(context).endswith(escaped)


class _HuggingFaceEncoder:
    """Encoder for ``.json`` files. If the pre-tokenizer splits on words, a space between two words is a boundary."""

    def __init__(self, model: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        spans_space = any(
            " " in token.content or token.rstrip for token in added_tokens
        )
        self._splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
            and not spans_space
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def is_boundary(self, text: str, pos: int) -> bool:
        return (
            self._splits_words
            and text[pos] == " "
            and text[pos - 1].isalpha()
            and text[pos + 1].isalpha()
        )


_ENCODERS = {".model": _SentencePieceEncoder, ".json": _HuggingFaceEncoder}


def _iter_signed_segments(
    encoder: _Encoder, text: str, segment_chars: int
) -> Iterator[tuple[int, str]]:
    """Yield (sign, segment) pairs whose signed token counts sum to the token count of ``text``.

    Tokenizers treat the start of a text specially, for example by prepending a space. Each segment after the first
    therefore starts one character before its boundary, and that character's token count is subtracted.
    """
    start, pos = 0, segment_chars
    while pos < len(text) - 1:
        if encoder.is_boundary(text, pos):
            yield 1, text[start:pos]
            yield -1, text[pos - 1]
            start, pos = pos - 1, pos + segment_chars
        else:
            pos += 1
    yield 1, text[start:]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    segment_chars: int = 4096,
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, using a local SentencePiece ``.model`` or Hugging Face ``.json`` tokenizer file.

    Long texts are split at the first safe boundary after every ``segment_chars`` characters, and the segments are
    encoded in equally sized batches. Tasks return only the counts. No BOS or EOS token is added and nothing is
    truncated; a span with no safe boundary is encoded as one segment.

    Null or empty text has 0 tokens. Rows are processed independently, so duplicate rows get equal counts and other
    columns may contain anything. An existing ``n_tokens`` column is replaced. Empty input returns an empty result.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"a tokenizer file must end in one of {sorted(_ENCODERS)}, unlike {path.name}"
        )
    if segment_chars < 2:
        raise ValueError("a segment must have at least two characters")
    encoder_cls = _ENCODERS[path.suffix]
    model = path.read_bytes()

    def create_converter() -> Converter:
        encoder = encoder_cls(model)

        def count_batch_tokens(texts: list[bytes]) -> list[int]:
            counts = [0] * len(texts)
            indexed_texts = enumerate(map(decode, texts))
            entries = (
                (index, *entry)
                for index, text in indexed_texts
                for entry in _iter_signed_segments(encoder, text, segment_chars)
            )
            for batch in batch_by_size(
                entries, size=lambda entry: len(entry[2].encode())
            ):
                indices, signs, segments = zip(*batch)
                for index, sign, length in zip(
                    indices, signs, encoder.lengths(list(segments))
                ):
                    counts[index] += sign * length
            return counts

        return count_batch_tokens

    return docs.withColumn(
        "n_tokens", map_texts(text_col, create_converter, pa.int64())
    )
