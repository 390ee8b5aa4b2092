"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of one to three characters by descending frequency. N-grams are
case-insensitive and extracted from letter sequences padded with a space on each side. A document's
distance from a language is the sum of its n-grams' rank differences (the out-of-place measure).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.arrays import segment_ids, concat_ranges, run_offsets, slice_batches
from plumecast.llm.corpus import pack_row, unpack_row
from plumecast.llm.words import SPACE, normalize_code_points
from plumecast.session import ship_package

UNDETERMINED = "und"
DOCUMENT_PROFILE_SIZE = 300
LANGUAGE_PROFILE_SIZE = 1000
MAX_LANGUAGES = 500
MIN_SCORE = 0.25

# Each n-gram packs up to three code points into one integer, with the last in the lowest bits.
_CODE_POINT_BITS = 21
_SLICE_BYTES = 2**20
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams and their counts for normalized text that starts and ends with a space.

    Only the trigrams are sorted; the shorter n-grams are counted as their prefixes.
    """
    is_letter = code_points != SPACE
    code_points = np.append(
        code_points[np.append(is_letter[:-1] | is_letter[1:], True)].astype(np.int64), 0
    )
    trigrams = np.sort(
        (code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]) << _CODE_POINT_BITS
        | code_points[2:]
    )
    offsets = run_offsets(trigrams)
    ngrams, counts = [], []
    for shift in (0, _CODE_POINT_BITS, 2 * _CODE_POINT_BITS):
        offsets = offsets[run_offsets(trigrams[offsets[:-1]] >> shift)]
        ngrams.append(trigrams[offsets[:-1]] >> shift)
        counts.append(offsets[1:] - offsets[:-1])
    within_word = ngrams[0] >> _CODE_POINT_BITS & (2**_CODE_POINT_BITS - 1) != SPACE
    is_valid = np.concatenate(
        [within_word, np.ones(len(ngrams[1]), bool), ngrams[2] != SPACE]
    )
    return np.concatenate(ngrams)[is_valid], np.concatenate(counts)[is_valid]


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as parallel arrays sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closest(self, code_points: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = count_ngrams(code_points)
        profile = ngrams[
            np.lexsort((ngrams, -counts))[: min(DOCUMENT_PROFILE_SIZE, self.size)]
        ]
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        match_starts = self.grams.searchsorted(profile)
        match_counts = self.grams.searchsorted(profile, "right") - match_starts
        doc_ranks = segment_ids(match_counts)
        entry_indices = concat_ranges(match_starts, match_counts)
        # An n-gram missing from a language has the maximum distance, `size`, so it scores zero.
        scores = self.size - np.abs(self.ranks[entry_indices] - doc_ranks)
        totals = np.bincount(
            self.language_numbers[entry_indices], scores, len(self.languages)
        )
        return self.languages[totals.argmax()], totals.max() / (
            self.size * len(profile)
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        ):
            code_points, offsets = normalize_code_points(
                batch["text"], np.strings.isalpha
            )
            predictions += [
                self.closest(code_points[start : end + 1])
                for start, end in pairwise(offsets)
            ]
        return pa.array(predictions, _PREDICTION_TYPE)


def fit_profiles(
    labelled: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams per `lang`, using every `text` in full.

    Ties are broken by n-gram length, then by code point. Rows with a null `lang` or no letters are
    ignored, and duplicate rows count each time. Profiles are sent to every task, so a `ValueError`
    is raised if there are more than `max_languages`.
    """
    ship_package(labelled.sparkSession)
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("place"))
        .filter(F.col("place") <= size)
    )
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"].alias(
                "grams"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    entries = sorted(
        (ngram, language_idx, rank)
        for language_idx, profile in enumerate(profiles)
        for rank, ngram in enumerate(profile.grams)
    )
    columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
    return LanguageProfiles([profile.lang for profile in profiles], size, *columns)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = count_ngrams(
                normalize_code_points(texts, np.strings.isalpha)[0]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _predict_language(documents: DataFrame, profiles: LanguageProfiles) -> Column:
    ship_package(documents.sparkSession)
    predict_udf = F.arrow_udf(profiles.predict, "lang_pred string, score double")
    return predict_udf(F.col("text").cast("string"))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 based on each full `text`, without a shuffle.

    The result is `und` with score 0 if the text is null or has no letters, or if `profiles` is
    empty. Ties between languages are broken by code point order. Duplicate rows are preserved,
    and existing `lang_pred` or `score` columns are overwritten.
    """
    scored = documents.select(
        pack_row(), _predict_language(documents, profiles).alias("found")
    )
    return unpack_row(
        scored, lang_pred=F.col("found.lang_pred"), score=F.col("found.score")
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    wanted: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return rows in a `wanted` language that score at least `min_score`, unchanged.

    `wanted` defaults to all fitted languages, without the `und` fallback. Text in a script that no
    profile covers scores 0. If `profiles` is empty, nothing can be classified and all rows are kept.
    """
    if not profiles.languages:
        return documents
    prediction = _predict_language(documents, profiles)
    wanted = profiles.languages if wanted is None else list(wanted)
    return documents.filter(
        prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
    )
