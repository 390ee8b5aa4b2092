import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumecast.llm.token_store import TokenStore
from plumecast.llm.tokenizing import encoder_for
from plumecast.llm.wavelet import WaveletMatrix
from tests.llm.corpora import generate_text, make_corpus_df, with_conflicting_columns

FRAGMENTS = [*"ab Z.,!'s\n\n\t\r7éß×÷ 　😀\0", "  ", "'re", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def any_tokenizer(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer_ids(any_tokenizer, texts):
    encoder, tokenizer = any_tokenizer
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "length, kinds", [(1, 1), (512, 2), (3000, 256), (5000, 257), (9999, 10**5)]
)
def test_wavelet_matrix_queries_match_raw_sequence(length, kinds):
    tokens = np.random.default_rng(length).integers(0, kinds, length)
    matrix = WaveletMatrix.of(tokens)
    assert (matrix.decode() == tokens).all()
    assert (matrix.access(np.arange(length)) == tokens).all()
    for token in (tokens[0], tokens[-1], kinds):
        positions = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(positions)
        assert (
            matrix.count(token, length // 3, length) == (positions >= length // 3).sum()
        )
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_store_round_trips_documents_and_supports_token_lookups(
    spark, tmp_path, tokenizer_file
):
    rows = [(n * 37 % 101 - 50, generate_text(n, n)) for n in range(101)]
    rows += [
        (60, None),
        (61, generate_text("long", 50_000)),
        (62, "twice"),
        (62, "twice"),
        (None, "last"),
    ]
    path = str(tmp_path / "store")
    TokenStore.write(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        path,
        tokenizer_file,
        0,
        shard_tokens=2000,
    )
    store = TokenStore(spark, path)
    tokenizer = Tokenizer.from_file(tokenizer_file)

    expected, stream = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    assert store.documents().orderBy("start").collect() == expected
    assert store.n_tokens == len(stream)
    shards_df = spark.read.parquet(f"{path}/shards")
    assert len(shards_df.inputFiles()) == shards_df.count() > 8

    positions = [0, 1999, 2000, 7777, len(stream) - 1]
    tokens_df = store.tokens_at([-1, *positions, len(stream)])
    assert dict(tokens_df.collect()) == {pos: stream[pos][0] for pos in positions}
    assert dict(store.counts([0, 50_256]).collect()) == {0: len(rows), 50_256: 0}
    token = stream[5000][0]
    expected_occurrences = [
        (pos, *entry[1:]) for pos, entry in enumerate(stream) if entry[0] == token
    ]
    assert (
        store.occurrences(token).orderBy("position").collect() == expected_occurrences
    )


def test_empty_corpus_produces_empty_store(spark, tmp_path, tokenizer_file):
    store = TokenStore.write(
        make_corpus_df(spark, []), str(tmp_path / "store"), tokenizer_file, 0
    )
    assert (store.n_tokens, store.documents().collect()) == (0, [])
