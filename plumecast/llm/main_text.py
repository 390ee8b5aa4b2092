"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones. Weights are fitted on labelled pages from the
probability that a token belongs to the article. Tokens are described by type (word, link word or
tag name) and location (inside or outside the page's `article` or `main` element, or on a page with
neither). A single linear scan then finds the highest-scoring contiguous region.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.corpus import pack_row, unpack_row
from plumecast.llm.html_tokens import (
    FURNITURE_TAG,
    INLINE_TAGS,
    LINK_WORD,
    WORD,
    Token,
    block_texts,
    tokenize,
)
from plumecast.session import ship_package

TRAINING_PAGES = 5000
# Penalty for a tag that is never part of an article, relative to a word that always is.
TAG_COST = 3.0

INSIDE, OUTSIDE, UNMARKED = _PLACES = "inside", "outside", "unmarked"

# Features that make up prose, followed by the full set of individually weighted features.
_PROSE_FEATURES = INLINE_TAGS | {
    WORD,
    *"blockquote br dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split(),
}
_OTHER_TAG = "#other"
_FEATURES = _PROSE_FEATURES | {
    "table",
    "td",
    "th",
    "tr",
    LINK_WORD,
    FURNITURE_TAG,
    _OTHER_TAG,
}
# Strength of the prior, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 20
# Minimum score for a region to be extracted, in units of article words.
_MIN_SCORE = 0.25


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from (in-article, total) labelled counts per location and feature."""

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, location: str, feature: str) -> float:
        article_count, total_count = self.counts.get((location, feature), (0, 0))
        probability = (article_count + _PRIOR_TOKENS * _prior(location, feature)) / (
            total_count + _PRIOR_TOKENS
        )
        return (
            probability
            if feature in (WORD, LINK_WORD)
            else TAG_COST * (probability - 1)
        )

    def extract(self, pages: pa.Array) -> pa.Array:
        weights = {key: self.weight(*key) for key in product(_PLACES, _FEATURES)}
        return pa.array(
            [_extract_page_text(page, weights) for page in _decode_texts(pages)],
            pa.string(),
        )


def max_sum_subarray(scores: Sequence[float]) -> tuple[int, int, float]:
    """Return the start, end and sum of the maximum-sum subarray, choosing the first on ties."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best[2]:
            best = (start, position + 1, total)
    return best


def label_by_markup(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Derive (`html`, `text`) training pairs from semantic markup, in place of manual labels.

    Samples about `max_pages` pages by a hash of `page_id`. Pages without an `article` or `main`
    element get a null text, which `fit_token_weights` skips.
    """
    ship_package(pages.sparkSession)
    hash_bucket = F.pmod(F.xxhash64("page_id"), F.lit(max(1, pages.count())))
    sampled_pages = pages.filter(hash_bucket < max_pages).select(
        F.col("html").cast("string")
    )
    return sampled_pages.withColumn(
        "text", F.arrow_udf(_extract_landmark_texts, "string")("html")
    )


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit token weights from `html` and its ground-truth main `text` (one block per line).

    Rows with a null in either column are skipped, and duplicate rows count each time. With no
    labelled pages, the weights fall back to their priors.
    """
    ship_package(labelled.sparkSession)
    counts = (
        labelled.select("html", "text")
        .mapInArrow(
            _count_tokens, "place string, feature string, in_article long, seen long"
        )
        .groupBy("place", "feature")
        .sum("in_article", "seen")
        .collect()
    )
    return TokenWeights(
        {(location, feature): tuple(sums) for location, feature, *sums in counts}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main `text` extracted from each full `html`, one block per line, without a shuffle.

    The highest-scoring region is extended over adjacent prose so that a short last line is kept.
    Menus, ads, forms and comments within it are removed. Character references are decoded, and
    whitespace is collapsed to single spaces.

    Null pages and pages without an article produce empty text. Ties go to the first region.
    Duplicate rows are preserved, and an existing `text` column is overwritten.
    """
    ship_package(pages.sparkSession)
    text = F.arrow_udf(weights.extract, "string")(F.col("html").cast("string"))
    return unpack_row(pages.select(pack_row(), text.alias("text")), text=F.col("text"))


def _prior(location: str, feature: str) -> float:
    if location != UNMARKED:
        return 0.999 if location == INSIDE else 0.001
    if feature in (FURNITURE_TAG, _OTHER_TAG, LINK_WORD, "a"):
        return 0.3
    return 0.95


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def _drop_boilerplate(tokens: list[Token]) -> list[Token]:
    return [token for token in tokens if not token.in_furniture]


def _find_content_landmark(tokens: list[Token]) -> str | None:
    """Return the page's most specific content landmark: "article", then "main", else None."""
    landmarks = {token.landmark for token in _drop_boilerplate(tokens)}
    return next((name for name in ("article", "main") if name in landmarks), None)


def _token_features(tokens: list[Token]) -> Iterator[tuple[str, str, int]]:
    """Yield each token's location, feature and count (its word count, or 1 for a tag)."""
    landmark = _find_content_landmark(tokens)
    for token in tokens:
        location = (
            UNMARKED
            if not landmark
            else INSIDE if token.landmark == landmark else OUTSIDE
        )
        feature = token.feature if token.feature in _FEATURES else _OTHER_TAG
        yield location, feature, token.words if token.text else 1


def _extract_page_text(page: str, weights: dict[tuple[str, str], float]) -> str:
    tokens = _drop_boilerplate(tokenize(page))
    scores = [
        count * weights[location, feature]
        for location, feature, count in _token_features(tokens)
    ]
    start, end, total = max_sum_subarray(scores)
    if total < _MIN_SCORE:
        return ""
    while start > 0 and tokens[start - 1].feature in _PROSE_FEATURES:
        start -= 1
    while end < len(tokens) and tokens[end].feature in _PROSE_FEATURES:
        end += 1
    blocks = {token.block for token in tokens[start:end] if token.words}
    return "\n".join(
        block_texts([token for token in tokens if token.block in blocks]).values()
    )


def _extract_landmark_texts(pages: pa.Array) -> pa.Array:
    texts = []
    for tokens in map(tokenize, _decode_texts(pages)):
        landmark = _find_content_landmark(tokens)
        content_tokens = [
            token for token in _drop_boilerplate(tokens) if token.landmark == landmark
        ]
        texts.append(
            "\n".join(block_texts(content_tokens).values()) if landmark else None
        )
    return pa.array(texts, pa.string())


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    article_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        batch = batch.drop_null()
        for page, text in zip(
            _decode_texts(batch["html"]), _decode_texts(batch["text"])
        ):
            tokens, label_lines = tokenize(page), set(text.split("\n"))
            text_by_block = block_texts(_drop_boilerplate(tokens))
            article_blocks = [
                block for block, line in text_by_block.items() if line in label_lines
            ]
            region = (
                range(article_blocks[0], article_blocks[-1] + 1)
                if article_blocks
                else range(0)
            )
            excluded_blocks = text_by_block.keys() - article_blocks
            for token, (location, feature, count) in zip(
                tokens, _token_features(tokens)
            ):
                in_article = (
                    token.block in region or location == INSIDE
                ) and token.block not in excluded_blocks
                # Every page also counts as UNMARKED, to train the weights for pages without landmarks.
                for location_key in (
                    {UNMARKED} if token.in_furniture else {UNMARKED, location}
                ):
                    total_counts[location_key, feature] += count
                    article_counts[location_key, feature] += count * (
                        in_article and not token.in_furniture
                    )
    if total_counts:
        columns = [
            *zip(*total_counts),
            [article_counts[key] for key in total_counts],
            total_counts.values(),
        ]
        yield pa.record_batch(
            [*map(list, columns)], ["place", "feature", "in_article", "seen"]
        )
