"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plumecast.llm.pii.examples import generate_labelled_examples
from plumecast.llm.pii.model import SpanModel, fit_model
from plumecast.llm.pii.redaction import find_spans, redact
from tests.llm.corpora import (
    generate_text,
    uses_python_udf,
    make_corpus_df,
    with_conflicting_columns,
)


def passes_luhn(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(generate_labelled_examples(spark))


def test_base_spans_match_reference_rules(spark, model):
    parts = [
        "a@b.c",
        "x_",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+1 (",
        ")",
        "1",
        "255",
        "256",
        "0007",
    ]
    parts += [
        "10.0.0.1",
        "4111111111111111",
        "4111 1111 1111 1111",
        "555-0100",
        *"é😀\n٣",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    spans_df = find_spans(make_corpus_df(spark, enumerate(texts)), model)
    assert not uses_python_udf(spans_df)
    base_spans = {
        doc_id: [span[:3] for span in spans if span.is_base]
        for doc_id, spans in spans_df.collect()
    }
    assert base_spans == dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in base_spans.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_recall_precision_and_calibration_on_held_out_examples(spark, model):
    examples_df = generate_labelled_examples(spark, 3000, seed=1)
    true_spans = set(examples_df.select("doc_id", F.inline("spans")).collect())
    predicted_spans = (
        find_spans(examples_df, model).select("doc_id", F.inline("spans")).collect()
    )
    true_positives = [row for row in predicted_spans if row[:4] in true_spans]
    assert len(true_positives) > 0.95 * len(true_spans)
    assert len(true_positives) > 0.93 * len(predicted_spans)
    model_spans = [row for row in predicted_spans if not row.is_base]
    expected = sum(row.probability for row in model_spans)
    assert sum(row[:4] in true_spans for row in model_spans) == pytest.approx(
        expected, rel=0.05
    )


def test_uses_context_to_classify_ambiguous_matches(spark, model):
    hex_string = "9f2c4e6a8b0d1f3e5a7c9e1b3d5f7a9c0e2b4d6f"
    cases = {
        f'token = "{hex_string}" was set': 'token = "[SECRET]" was set',
        f"fixed in commit {hex_string} today": None,
        "They were born on 1984-03-17 in town": "They were born on [BIRTH_DATE] in town",
        "It was published 1984-03-17 in town": None,
        "My card is 4111111111111112": "My card is [CARD]",
        "It read 4111111111111112 then": None,
        "Call 202-555-0142, please": "Call [PHONE], please",
        "Your order 202-555-0142 has left": None,
        "sam [at] example [dot] org or sam@example.org": "[EMAIL] or [EMAIL]",
        "😀 +4111111111119 and 10.0.0.1.": "😀 [PHONE] and [IP].",
        "In 1999, 25 of 300 people said 3.14": None,
    }
    results = (
        redact(make_corpus_df(spark, enumerate(cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_handles_edge_case_rows(spark, model):
    pathological_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    long_text = f"{generate_text(0, 100_000)} 10.0.0.1"
    rows = [
        (0, None),
        (1, ""),
        (2, "a@b.cd"),
        (2, "a@b.cd"),
        (None, long_text),
        *enumerate(pathological_texts, 3),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    results = find_spans(docs_df, model).orderBy("doc_id").collect()
    assert [
        (doc_id, [span.end for span in spans if span.is_base])
        for doc_id, spans in results
    ] == [
        (None, [len(long_text)]),
        *enumerate([[], [], [6], [], [], [], [200_003]]),
    ]
    redacted_df = redact(docs_df.filter("doc_id < 3"), model).orderBy("doc_id")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert find_spans(docs_df.limit(0), model).collect() == []


def test_redacts_long_email_list_and_preserves_separators(spark, model):
    separator = "\ufeff 😀 é\n"
    docs_df = make_corpus_df(spark, [(1, f"sam@example.org{separator}" * 40_000)])
    assert redact(docs_df, model).first().text == f"[EMAIL]{separator}" * 40_000


def test_untrained_model_finds_only_base_spans(spark):
    assert fit_model(generate_labelled_examples(spark, 0)) == SpanModel()
    docs_df = make_corpus_df(spark, [(1, "ssn 078-05-1120, a@b.cd")])
    assert redact(docs_df, SpanModel()).first().text == "ssn 078-05-1120, [EMAIL]"
