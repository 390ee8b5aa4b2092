import re
from collections import Counter

import pytest

from plumecast.llm.language import identify_languages, filter_by_language, fit_profiles
from tests.llm.corpora import generate_text, make_corpus_df, with_conflicting_columns

LANGUAGES = {
    "aa": "the and ing th er of an".split(),
    "bb": "sch ein ung ich er ü an".split(),
    "cc": "ción que ña os er la an".split(),
}


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def out_of_place_distance(doc_profile, lang_profile):
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 1000
        for rank, ngram in enumerate(doc_profile)
    )


@pytest.fixture(scope="module")
def labelled():
    return [
        (n, generate_text(n, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 8)
    ]


@pytest.fixture(scope="module")
def profiles(spark, labelled):
    invalid_rows = [(90, None, "dd"), (91, "12 34", "ee"), (92, "жжж", None)]
    return fit_profiles(
        with_conflicting_columns(
            make_corpus_df(spark, labelled + invalid_rows, "doc_id", "text", "lang")
        )
    )


def test_scores_match_brute_force_out_of_place_distance(spark, labelled, profiles):
    lang_profiles = {
        language: build_ngram_profile(
            [text for _, text, label in labelled if label == language], 1000
        )
        for language in LANGUAGES
    }
    texts = [
        generate_text(n, 1 + 40 * n, sum(LANGUAGES.values(), [])).title() + "!! 7x"
        for n in range(6)
    ]
    for row in identify_languages(
        make_corpus_df(spark, enumerate(texts)), profiles
    ).collect():
        doc_profile = build_ngram_profile([row.text], 300)
        distance, language = min(
            (out_of_place_distance(doc_profile, lang_profiles[name]), name)
            for name in lang_profiles
        )
        assert row.lang_pred == language
        assert row.score == pytest.approx(1 - distance / 1000 / len(doc_profile))


def test_identifies_language_of_held_out_texts(spark, profiles):
    rows = [
        (n, generate_text(-n, 8, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 40, 1)
    ]
    predictions_df = identify_languages(
        make_corpus_df(spark, rows, "doc_id", "text", "lang"), profiles
    )
    assert predictions_df.filter("lang = lang_pred").count() >= 118


def test_handles_edge_case_rows(spark, profiles):
    mixed_text = (
        generate_text(1, 2000, LANGUAGES["aa"])
        + " "
        + generate_text(2, 200_000, LANGUAGES["bb"])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, "жук"),
        (None, mixed_text),
        (3, "жук"),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    predictions = identify_languages(docs_df, profiles).collect()
    assert profiles.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "aa",
    ]
    assert [row.score for row in predictions[:4]] == [0, 0, 0, 0]
    filtered_df = filter_by_language(docs_df, profiles)
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [None],
    )
    assert filter_by_language(docs_df, profiles, wanted=["aa"]).isEmpty()


def test_empty_profiles_leave_documents_undetermined_and_unfiltered(spark, profiles):
    empty_df = make_corpus_df(spark, [], "doc_id", "text", "lang")
    docs_df = make_corpus_df(spark, [(1, "words")])
    empty_profiles = fit_profiles(empty_df)
    assert identify_languages(docs_df, empty_profiles).first()[2:] == ("und", 0.0)
    assert filter_by_language(docs_df, empty_profiles).count() == 1
    assert identify_languages(empty_df, profiles).isEmpty()


def test_fit_profiles_raises_on_too_many_languages(spark, labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(
            make_corpus_df(spark, labelled, "doc_id", "text", "lang"), max_languages=2
        )
