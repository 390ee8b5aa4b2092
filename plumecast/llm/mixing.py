"""Mix sources to target weights by sampling whole documents with the cube method.

A source with a sampling rate of 1.3 contributes every document once, plus a balanced 30 percent
sample. Unlike Bernoulli sampling, this matches both the expected word count and the expected
document count. The flight phase runs in blocks of bounded size, regardless of source size. Each
block leaves at most two undecided documents, which are regrouped into fewer blocks until one block
per source remains for the landing phase.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm import cube
from plumecast.llm.arrays import run_offsets, align_batches_to_groups
from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    doc_key_columns,
    materialize,
    deduplicate_by_key,
    pack_row,
    row_hash,
    get_shuffle_partitions,
    text_or_empty,
    unpack_row,
)
from plumecast.session import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS = 512

# `origin` wraps the source in a struct to make the join key null-safe.
_SAMPLING_UNIT_KEY = [*DOC_KEY_COLUMNS, "origin"]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name. A `None` key matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    return F.array(*map(F.lit, weights))[F.col("source_rank") % len(weights)]


def compute_source_targets(
    sources: DataFrame, weight: Column, budget: float, max_repeats: float
) -> DataFrame:
    """Add a `target` word count to a table with one (`source`, `source_size`) row per source.

    Allocates `budget` times the total size in proportion to `weight`. Each target is capped at
    `max_repeats` times the source's size, and the excess is redistributed until all are within their
    caps. Null or negative weights are treated as 0, so those sources contribute nothing. `weight`
    may reference `source_rank`, the source's zero-based rank in code point order, nulls last.
    """
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    sources = materialize(
        _rank_sources(sources).withColumn("weight", weight).drop("source_rank")
    )
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_words, uncapped_weight = sources.agg(
            F.sum(
                F.col("source_size") * float(budget)
                - F.when(is_capped, cap).otherwise(0)
            ),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_words / uncapped_weight


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute the number of `copies` per document; see `compute_source_targets` for the arguments.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies` and
    `taken` (size times copies). Per source, the sampled word count is within half a document of the
    target, and total copies differ from the expected count by less than two. The plan is
    deterministic for the given rows and `seed`, regardless of row order or partitioning.

    Null texts have size 0, and sources with no words contribute nothing. Null is treated as a
    regular source. Rows are deduplicated by id, text and source. Other columns are not read.
    Empty input returns no rows.
    """
    plan = _sample_documents(
        documents, weight, budget, max_repeats, seed, block_documents
    )
    sampled_words = F.col("size") * F.col("copies")
    id_columns = key_to_doc_id().alias("doc_id"), F.col("origin.source").alias("source")
    return plan.select(
        *id_columns,
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words.alias("taken"),
    )


def mix_documents(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document's original row, repeated by its number of `copies` from `plan_mix`."""
    plan = _sample_documents(
        documents, weight, budget, max_repeats, seed, BLOCK_DOCUMENTS
    )
    selected = plan.filter("copies > 0").select(*_SAMPLING_UNIT_KEY, "copies")
    rows = documents.select(pack_row(), *doc_key_columns(), _source_key()).join(
        selected, _SAMPLING_UNIT_KEY
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return unpack_row(
        deduplicate_by_key(rows, _SAMPLING_UNIT_KEY, row_hash()).select(
            "row", copy_number
        )
    )


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Add `source_rank` using range partitioning, since there may be one source per web host."""
    order = F.asc_nulls_last("source")
    partitioned = sources.repartitionByRange(
        get_shuffle_partitions(sources.sparkSession), order
    )
    with_partition_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    row_counts = dict(with_partition_id.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(order)) - 1
    global_rank = F.lit(list(offsets))[F.col("_range")] + local_rank
    return with_partition_id.withColumn("source_rank", global_rank).drop("_range")


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sample_documents(
    documents: DataFrame,
    weight: Column,
    budget: float,
    max_repeats: float,
    seed: int,
    block_documents: int,
) -> DataFrame:
    if block_documents < 4:
        raise ValueError("Blocks of under four documents would never get fewer")
    ship_package(documents.sparkSession)
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    units = materialize(
        documents.select(*doc_key_columns(), _source_key(), word_count).distinct()
    )
    sources = units.groupBy("origin.source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_documents).alias("blocks"),
    )
    targets = compute_source_targets(sources, weight, budget, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    base_copies = F.floor(rate).alias("copies")
    probability = (rate - F.floor(rate)).alias("chance")
    rates = targets.select(
        _source_key(), "source_size", "target", "blocks", base_copies, probability
    )

    undecided = units.join(rates, "origin")
    decided = undecided.limit(0)
    is_decided = F.col("chance").isin(0.0, 1.0)
    while True:
        round_result = materialize(_sample_blocks(undecided, seed))
        decided = decided.unionByName(round_result.filter(is_decided))
        next_block_count = F.ceil(2 * F.col("blocks") / block_documents)
        undecided = round_result.filter(~is_decided).withColumn(
            "blocks", next_block_count
        )
        if undecided.isEmpty():
            return decided.withColumn(
                "copies", F.col("copies") + F.col("chance").cast("long")
            )


def _sample_blocks(units: DataFrame, seed: int) -> DataFrame:
    unit_hash = F.xxhash64(F.lit(seed), "blocks", *DOC_KEY_COLUMNS)
    block_id = F.xxhash64("origin", "blocks", F.pmod(unit_hash, "blocks"))
    partitioned = units.withColumn("block", block_id).repartition("block")
    sorted_units = partitioned.sortWithinPartitions(
        "block", unit_hash, *DOC_KEY_COLUMNS
    )
    return sorted_units.mapInArrow(partial(_sample_batches, seed=seed), units.schema)


def _sample_batches(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "block"):
        updated_probabilities = []
        for start, end in pairwise(run_offsets(batch["block"].to_numpy())):
            block = batch.slice(start, end - start)
            probabilities = block["chance"].to_pylist()
            sizes = block["size"].to_pylist()
            rng = Random(f"{seed}/{block['block'][0]}")
            cube.run_flight_phase(probabilities, sizes, rng)
            if block["blocks"][0].as_py() == 1:
                cube.run_landing_phase(probabilities, sizes, rng)
            updated_probabilities += probabilities
        column_idx = batch.schema.get_field_index("chance")
        yield batch.set_column(
            column_idx, "chance", pa.array(updated_probabilities)
        ).drop_columns("block")
