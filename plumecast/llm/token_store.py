"""On-disk token id storage, with one compressed, searchable wavelet matrix file per shard.

    <path>/shards/*.parquet   one row per file: bit-planes, alphabet and document metadata
    <path>/manifest.json      start offset of each part in the token stream; written last

A *part* is the `doc_id` range partition encoded by one task, split into shards at document
boundaries. Spark writes and commits the files, so any file system works and task retries leave no
partial output.
"""

import json
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm.arrays import binary_array, lengths_to_offsets, slice_batches
from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    get_shuffle_partitions,
    text_or_empty,
)
from plumecast.llm.tokenizing import encoder_for
from plumecast.llm.wavelet import BitPlane, WaveletMatrix
from plumecast.session import ship_package
from plumecast.storage import Location

SHARD_TOKENS = 2**22

_SLICE_BYTES = 2**21
_OCCURRENCES_PER_BATCH = 2**16
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet array<long>, planes array<binary>"
)


class Shard(NamedTuple):
    """One shard file. `start` is its global token offset; `doc_offsets` are shard-relative."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    tokens: WaveletMatrix


class TokenStore:
    """The token stream of a corpus: documents sorted by `doc_id`, each terminated by `end_id`."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        manifest = json.loads((Location(spark, path) / "manifest.json").read())
        self.n_tokens: int = manifest["n_tokens"]
        self._part_starts = dict(manifest["part_starts"])
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize `text` without truncation or special tokens and write a new store at `path`.

        `tokenizer_file` is a `tokenizers` JSON file that only needs to exist on the driver.
        A shard holds at most `shard_tokens` tokens, or a single longer document. Null text is
        treated as empty and produces only `end_id`. Null ids sort last. Rows with duplicate ids are
        all stored, in an arbitrary but deterministic order. Other columns are ignored, and empty
        input produces an empty store.
        """
        spark = documents.sparkSession
        ship_package(spark)
        build_shards = partial(
            _build_shards,
            definition=Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        doc_id = F.col("doc_id").cast("long")
        text = text_or_empty().alias("text")
        shards = (
            documents.select(*doc_key_columns(), doc_id, text)
            .repartitionByRange(get_shuffle_partitions(spark), *DOC_KEY_COLUMNS)
            .sortWithinPartitions(*DOC_KEY_COLUMNS)
            .mapInArrow(build_shards, _SHARD_SCHEMA)
        )
        options = {"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
        shards.write.options(**options).parquet(f"{path}/shards", compression="zstd")

        written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        sizes = dict(sorted(written_shards.groupBy("part").sum("n_tokens").collect()))
        starts = list(accumulate(sizes.values(), initial=0))
        manifest = {
            "n_tokens": starts[-1],
            "end_id": end_id,
            "part_starts": [*zip(sizes, starts)],
        }
        (Location(spark, path) / "manifest.json").create(json.dumps(manifest).encode())
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, stream offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
        return self._scan(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token` at each stream `position`, omitting out-of-range positions."""
        parts = list(self._part_starts)
        starts = list(self._part_starts.values())
        parts_to_scan = {
            parts[bisect(starts, pos) - 1]
            for pos in positions
            if 0 <= pos < self.n_tokens
        }
        read = partial(
            _read_tokens_at, positions=np.unique(np.array(positions, np.int64))
        )
        return self._scan(
            read, "position long, token long", F.col("part").isin(parts_to_scan)
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the `count` of each `token`, using only rank queries."""
        counts = self._scan(
            partial(_count_tokens, tokens=sorted(set(tokens))), "token long, count long"
        )
        return counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each `position`, `doc_id` and in-document `offset` of `token`, using select queries."""
        schema = "position long, doc_id long, offset long"
        return self._scan(partial(_find_occurrences, token=token), schema)

    def _scan(
        self,
        read: Callable[[Shard], Iterator[dict]],
        schema: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        scan = partial(_scan_shards, read=read, part_starts=self._part_starts)
        return self._files.filter(shard_filter).mapInArrow(scan, schema)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        token_ids, offsets = encoder_for(definition).encode(batch["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_boundaries = offsets[1:-1] + np.arange(1, batch.num_rows)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(terminated_ids, doc_boundaries)
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffered_docs, start, end = [], 0, 0
    for doc_id, token_ids in _encode_documents(batches, definition, end_id):
        if buffered_docs and end + len(token_ids) - start > shard_tokens:
            yield _build_shard_row(buffered_docs, start)
            buffered_docs, start = [], end
        buffered_docs.append((doc_id, token_ids))
        end += len(token_ids)
    if buffered_docs:
        yield _build_shard_row(buffered_docs, start)


def _build_shard_row(
    documents: list[tuple[int | None, np.ndarray]], start: int
) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    tokens = WaveletMatrix.of(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_part": [start],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [list(map(len, token_ids))],
            "alphabet": [tokens.alphabet],
            "planes": [[plane.packed for plane in tokens.planes]],
        }
    )


def _scan_shards(
    batches: Iterable[pa.RecordBatch],
    read: Callable[[Shard], Iterator[dict]],
    part_starts: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            planes = [
                BitPlane(packed, row["n_tokens"].as_py())
                for packed in row["planes"].as_py()
            ]
            shard = Shard(
                part_starts[row["part"].as_py()] + row["start_in_part"].as_py(),
                row["doc_ids"].values,
                lengths_to_offsets(row["doc_tokens"].values.to_numpy()),
                WaveletMatrix(row["alphabet"].values.to_numpy(), planes),
            )
            yield from map(pa.record_batch, read(shard))


def _read_documents(shard: Shard) -> Iterator[dict]:
    yield {
        "doc_id": shard.doc_ids,
        "start": shard.start + shard.doc_offsets[:-1],
        "n_tokens": np.diff(shard.doc_offsets),
        "ids": binary_array(shard.tokens.decode().astype("<u4"), shard.doc_offsets),
    }


def _read_tokens_at(shard: Shard, positions: np.ndarray) -> Iterator[dict]:
    start, end = positions.searchsorted([shard.start, shard.start + len(shard.tokens)])
    matched_positions = positions[start:end]
    yield {
        "position": matched_positions,
        "token": shard.tokens.access(matched_positions - shard.start),
    }


def _count_tokens(shard: Shard, tokens: list[int]) -> Iterator[dict]:
    counts = [shard.tokens.count(token) for token in tokens]
    yield {"token": np.array(tokens, np.int64), "count": np.array(counts, np.int64)}


def _find_occurrences(shard: Shard, token: int) -> Iterator[dict]:
    count = shard.tokens.count(token)
    for batch_start in range(0, count, _OCCURRENCES_PER_BATCH):
        ranks = np.arange(batch_start, min(batch_start + _OCCURRENCES_PER_BATCH, count))
        positions = shard.tokens.select(token, ranks)
        doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
        yield {
            "position": shard.start + positions,
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - shard.doc_offsets[doc_indices],
        }
