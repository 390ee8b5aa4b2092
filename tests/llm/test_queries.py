"""Test the built-in queries and the pipeline on the sample corpus against pure-Python references."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plumecast.llm import queries
from plumecast.llm.__main__ import main
from plumecast.llm.corpus import materialize
from tests.llm.corpora import (
    replace_words,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import best_similarity
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_pii import plain_spans
from tests.llm.test_repeats import brute_force
from tests.llm.test_sharding import assert_exact_shards


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_data):
    return column_by_id(small_data, "documents", "text")


def test_shuffled_shards(spark, small_data, texts):
    rows = queries.shuffled_shards(spark, small_data).collect()
    assert_exact_shards(rows, 8)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_language_id_on_held_out_documents(spark, medium_data):
    languages = column_by_id(medium_data, "documents", "lang")
    rows = queries.language_id(spark, medium_data).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == languages[row.doc_id] for row in rows) > 0.95 * len(
        rows
    )


def test_substring_dedup(spark, small_data, texts):
    assert sorted(queries.substring_dedup(spark, small_data).collect()) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(texts.items(), 100).items()
    ]


def test_page_main_text(spark, small_data):
    pages = column_by_id(small_data, "pages", "html")
    rows = queries.page_main_text(spark, small_data).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_personal_data(spark, small_data, texts):
    rows = queries.personal_data(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = ["%s:%d:%d" % span for span in plain_spans(texts[row.doc_id])]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_benchmark_leaks(spark, small_data, texts):
    items = column_by_id(small_data, "benchmark", "text")
    leaks = {row[:2] for row in queries.benchmark_leaks(spark, small_data).collect()}
    assert (
        leaks >= {(d, i) for d in texts for i in items if items[i] in texts[d]} != set()
    )
    assert all(
        best_similarity(texts[doc_id], items[item_id]) >= 0.8
        for doc_id, item_id in leaks
    )


def test_near_duplicate_classes(spark, small_data, texts):
    actual = dict(queries.near_duplicate_classes(spark, small_data).collect())
    assert actual == brute_force_classes(texts.items())


def test_token_shards(spark, small_data, texts):
    rows = sorted(queries.token_shards(spark, small_data).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_source_mix(spark, small_data, texts):
    rows = queries.source_mix(spark, small_data).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_cli_runs_query(spark, small_data, texts, tmp_path):
    main(
        ["language_id", "--data", small_data, "--output", str(tmp_path / "out")], spark
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(texts)


def test_pipeline_stages_produce_expected_rows(spark, tmp_path):
    item = generate_text("item", 30)
    clean_rows = [(n, generate_text(n, 100), "xx", f"s{n % 4}") for n in range(40)]
    rejected_rows = [
        (50, None, None, None),
        (51, "", "xx", "s0"),
        (52, "жук жук", None, "s0"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1], "xx", None),
        (61, replace_words(clean_rows[2][1], 0, 1), "xx", "s0"),
    ]
    contaminated_row = (70, f"{generate_text(70, 50)} {item}", "xx", "s1")
    long_row = (None, generate_text(-1, 60_000), None, None)
    rows = [*clean_rows, *rejected_rows, *duplicate_rows, contaminated_row, long_row]
    make_corpus_df(spark, [(0, item)], "item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = input_df = with_conflicting_columns(
        make_corpus_df(spark, rows, "doc_id", "text", "lang", "source")
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.columns == input_df.columns + ["shard", "slot"] * (
            name == "sharding"
        )
    assert ids_by_stage["language_id"] == Counter([*range(40), 0, 60, 61, 70, None])
    assert ids_by_stage["near_dedup"] == Counter([*range(40), 70, None])
    assert ids_by_stage["decontamination"] == Counter([*range(40), None])
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["sharding"]
        == Counter([*range(40)] * 2 + [None])
    )
    assert_exact_shards(docs_df.collect(), 8)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, [], "item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    empty_df = make_corpus_df(spark, [], "doc_id", "text", "lang", "source")
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
