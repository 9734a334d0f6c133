"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often tokens of the same kind appear inside the article
on labelled pages. The contiguous span of tokens with the highest total score is extracted as the article.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import decode, map_texts, to_utf8
from shoptrail.llm.markup import Token, iter_text_blocks, tokenize
from shoptrail.llm.rows import deterministic_uniform

# A token's feature is its (zone, kind) pair. The zone is "inside" or "outside" the element that the page marks as its
# article, or "unmarked" if the page has no such element.
Weights = Mapping[tuple[str, str], float]

# Prior probability that a token of each kind is part of the article. The "furniture" kinds are boilerplate.
_PRIOR_SHARES = {
    "title word": 0.99,
    "prose word": 0.95,
    "loose word": 0.7,
    "link word": 0.2,
    "furniture word": 0.0,
    "prose tag": 0.45,
    "inline tag": 0.45,
    "list tag": 0.3,
    "link tag": 0.2,
    "layout tag": 0.0,
    "furniture tag": 0.0,
}
_ZONE_SHIFTS = {"inside": 0.5, "unmarked": 0.0, "outside": -1.0}
_PRIOR_TOKENS = 20
# Minimum weight magnitude, which keeps words strictly positive and tags strictly negative.
_MIN_WEIGHT = 1e-4
_FEATURE_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "zone": pa.string(),
            "kind": pa.string(),
            "inside": pa.int64(),
            "total": pa.int64(),
        }
    )
)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum slice (Kadane's algorithm), or an empty one if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _assign_zones(tokens: list[Token]) -> list[str]:
    """Return each token's zone relative to the page's marked article.

    That is the landmark with the most words among those containing a title or at least half of the content words.
    """
    word_counts, titled_landmarks = Counter(), set()
    for token in tokens:
        if token.kind in ("title word", "prose word", "loose word"):
            word_counts[token.landmark] += token.words
            if token.kind == "title word":
                titled_landmarks.add(token.landmark)
    half_total = word_counts.total() / 2
    for landmark, count in word_counts.most_common():
        if (
            landmark >= 0
            and count
            and (landmark in titled_landmarks or count >= half_total)
        ):
            return [
                "inside" if token.landmark == landmark else "outside"
                for token in tokens
            ]
    return ["unmarked"] * len(tokens)


def _token_size(token: Token) -> int:
    return 1 if token.kind.endswith("tag") else token.words


def _render_text(tokens: Iterable[Token]) -> str:
    return "\n\n".join(filter(None, iter_text_blocks(tokens)))


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring token span, excluding any boilerplate within it."""
    tokens = tokenize(page)
    scores = (
        weights[zone, token.kind] * _token_size(token)
        for zone, token in zip(_assign_zones(tokens), tokens)
    )
    return _render_text(tokens[find_max_subarray(scores)])


def _extract_marked_article(page: str) -> str | None:
    tokens = tokenize(page)
    return (
        _render_text(
            token
            for zone, token in zip(_assign_zones(tokens), tokens)
            if zone == "inside"
        )
        or None
    )


def label_by_markup(pages: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """Derive (``html``, ``text``) training rows from ``<article>`` or ``<main>`` markup, in place of manual labels.

    Uses a sample of up to roughly ``sample_rows`` distinct pages, selected by a hash of their HTML.
    """
    sample = (
        pages.select("html")
        .filter(deterministic_uniform("html") * pages.count() < sample_rows)
        .distinct()
    )
    article = map_texts(
        "html",
        lambda: lambda batch: [_extract_marked_article(decode(page)) for page in batch],
        pa.string(),
    )
    return sample.withColumn("text", article).filter("text IS NOT NULL")


def _count_features(page: str, article: str) -> list[tuple[str, str, int, int]]:
    """Count each feature's occurrences from the article's first block to its last, and in the whole page.

    A page with a marked article is also counted as unmarked, so that it trains the weights for unmarked pages too.
    """
    tokens = tokenize(page)
    article_blocks = set(article.split("\n\n"))
    page_blocks = list(iter_text_blocks(tokens))
    block_indices = accumulate(token.text == "\n" for token in tokens)
    matched_positions = [
        position
        for position, (token, block_index) in enumerate(zip(tokens, block_indices))
        if token.words
        and not token.furniture
        and page_blocks[block_index] in article_blocks
    ]
    article_span = (
        range(matched_positions[0], matched_positions[-1] + 1)
        if matched_positions
        else range(0)
    )
    inside_counts, total_counts = Counter(), Counter()
    for position, (zone, token) in enumerate(zip(_assign_zones(tokens), tokens)):
        for feature in {(zone, token.kind), ("unmarked", token.kind)}:
            total_counts[feature] += _token_size(token)
            inside_counts[feature] += _token_size(token) * (
                position in article_span and not token.furniture
            )
    return [
        (*feature, inside_counts[feature], count)
        for feature, count in total_counts.items()
    ]


def _count_features_batch(pages: pa.Array, articles: pa.Array) -> pa.Array:
    return pa.array(
        (
            _count_features(decode(page.as_py()), decode(text.as_py()))
            for page, text in zip(pages, articles)
        ),
        _FEATURE_COUNTS_TYPE,
    )


def learn_weights(labelled_pages: DataFrame) -> Weights:
    """Learn a weight between -1 and 1 for every feature from each page's ``html`` and expected ``text``.

    The weight is ``2 * p - 1``, where ``p`` is the smoothed fraction of the feature's occurrences inside articles,
    clamped to be positive for words and negative for tags. Unseen features fall back to their prior, so even empty
    input gives usable weights. Rows with a null in either column are ignored.
    """
    count_udf = F.arrow_udf(
        _count_features_batch,
        "array<struct<zone: string, kind: string, inside: long, total: long>>",
    )
    page_counts = (
        labelled_pages.select("html", "text")
        .dropna()
        .select(F.inline(count_udf(to_utf8("html"), to_utf8("text"))))
    )
    feature_rows = page_counts.groupBy("zone", "kind").sum("inside", "total").collect()
    counts = {(zone, kind): sums for zone, kind, *sums in feature_rows}

    def compute_weight(zone: str, kind: str) -> float:
        inside, total = counts.get((zone, kind), (0, 0))
        prior = min(max(_PRIOR_SHARES[kind] + _ZONE_SHIFTS[zone], 0), 1)
        raw_weight = 2 * (inside + prior * _PRIOR_TOKENS) / (total + _PRIOR_TOKENS) - 1
        return (
            min(raw_weight, -_MIN_WEIGHT)
            if kind.endswith("tag")
            else max(raw_weight, _MIN_WEIGHT)
        )

    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in _ZONE_SHIFTS
        for kind in _PRIOR_SHARES
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's full ``html``, however long or badly nested.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    separated by a blank line. If two spans tie for the highest score, the first is used.

    Null, empty and boilerplate-only pages get an empty string. The result depends only on ``html``, so duplicate rows
    get the same text. An existing ``text`` column is replaced, and empty input gives empty output.
    """
    article = map_texts(
        "html",
        lambda: lambda batch: [
            extract_page_text(decode(page), weights) for page in batch
        ],
        pa.string(),
    )
    return pages.withColumn("text", article)
