"""Predefined queries that run each operator on a corpus directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text) as `<name>.parquet`. Large outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm.corpus import read_table, text_or_empty
from plumecast.llm.decontamination import Decontaminator
from plumecast.llm.language import identify_languages, fit_profiles
from plumecast.llm.main_text import (
    extract_main_text,
    label_by_markup,
    fit_token_weights,
)
from plumecast.llm.mixing import plan_mix, round_robin_weights
from plumecast.llm.near_duplicates import NearDuplicateDetector
from plumecast.llm.pii.candidates import BASE_KINDS
from plumecast.llm.pii.examples import generate_labelled_examples
from plumecast.llm.pii.model import fit_model
from plumecast.llm.pii.redaction import find_spans
from plumecast.llm.repeats import remove_repeats
from plumecast.llm.sharding import shuffle_into_shards
from plumecast.llm.token_store import TokenStore
from plumecast.storage import create_working_folder

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shuffled shards whose row counts differ by at most one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = fit_profiles(documents.filter(~held_out))
    predictions = identify_languages(documents.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    documents = read_table(spark, data_dir, "documents")
    doc_spans = find_spans(documents, fit_model(generate_labelled_examples(spark)))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return doc_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain benchmark items, with the matched item and its position."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return Decontaminator().leaks(read_table(spark, data_dir, "documents"), benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum `doc_id`."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents into a token store and return per-document stats read back from it.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    documents = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        documents, create_working_folder(spark), tokenizer_file, EOS_TOKEN_ID
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan words sampled per document with round-robin source weights 5, 2, 1 and a 150% budget."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
