"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

Each text is a bag of lowercased words weighted by term frequency. For every sample, a term's hash
is used to draw r and c from Gamma(2, 1) and a uniform b. With t = floor(ln(weight) / r + b), the
term that minimises a = c / exp(r (t - b + 1)) is selected. Two texts select the same (term, t) with
a probability equal to their generalised Jaccard similarity: sum of min over sum of max weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm.corpus import text_or_empty

NUM_SAMPLES = 64

_HEX_DIGITS = 4
# The minimum `a` times the text's total weight is exponentially distributed with mean 1, so it
# exceeds this bound once in 10**9 samples, far less often than two samples' digests collide.
# Skip the logarithms for terms where a product of the uniform draws shows the bound is exceeded.
_PRUNING_BOUND = 21


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return `keys` and a `fingerprint` of each full `text`, with four hex digits per sample.

    Terms are counted per row and aggregated map-side, so only signatures are shuffled. No shuffle
    is needed if `texts` is already partitioned by one of the keys.

    Null, empty and blank texts share one fingerprint. Rows are deduplicated by keys and text, and
    null keys are treated as regular values. Other columns are not read. Empty input returns no rows.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    key_columns = [F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)]
    text = text_or_empty()
    terms = _weighted_terms(
        texts.select(
            *key_columns, F.xxhash64(text).alias("variant"), _word_hashes(text)
        )
    )
    signatures = terms.groupBy(*key_aliases, "variant").agg(
        *(
            F.expr(f"min({_log_a_sql(sample)}) AS sample{sample}")
            for sample in range(samples)
        )
    )
    # `a` is determined by the sample, the term and t, so its hash identifies the selected (term, t).
    digest_exprs = (
        f"right(hex(xxhash64(sample{sample}) | {16**_HEX_DIGITS}), {_HEX_DIGITS})"
        for sample in range(samples)
    )
    fingerprint = F.expr(f"lower(concat({', '.join(digest_exprs)}))")
    return signatures.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_DIGITS))
    width = F.lit(_HEX_DIGITS)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.size(matches) / F.size(starts)


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _weighted_terms(texts: DataFrame) -> DataFrame:
    """Explode each row into its distinct weighted terms, or a placeholder if it has no words."""
    passthrough_columns = [name for name in texts.columns if name != "words"]
    # Explode a single-element array to stop Catalyst from inlining the sort into the filter below.
    sorted_words = texts.select(
        *passthrough_columns, F.explode(F.array(F.sort_array("words"))).alias("words")
    )
    word_count = F.size("words")
    boundaries = F.filter(
        F.sequence(F.lit(0), word_count),
        lambda pos: ~F.get("words", pos - 1).eqNullSafe(F.get("words", pos)),
    )
    runs = sorted_words.select(
        "*", word_count.alias("total"), F.explode(F.array(boundaries)).alias("cuts")
    )
    starts = F.slice("cuts", 1, F.greatest(F.size("cuts") - 1, F.lit(0)))
    terms = runs.select("*", F.posexplode_outer(starts).alias("run", "start"))
    weight = F.coalesce(F.get("cuts", F.col("run") + 1) - F.col("start"), F.lit(1))
    return terms.select(
        *passthrough_columns,
        F.coalesce(F.get("words", "start"), F.lit(0)).alias("term"),
        F.when(weight > 1, F.log(weight)).otherwise(0.0).alias("log_weight"),
        (weight * float(_PRUNING_BOUND) / F.greatest("total", F.lit(1))).alias("reach"),
    )


def _log_a_sql(sample: int) -> str:
    """Build SQL for a term's ln(a), or null if pruned by a >= (1 - exp(-c)) exp(-r) / weight."""
    bits = f"xxhash64(term ^ {2 * sample})"
    u1, u2, u3, u4 = (
        f"((shiftright({bits}, {shift}) & 65535) + 0.5D)" for shift in (0, 16, 32, 48)
    )
    exp_neg_r = f"({u1} * {u2} * {2.0**-32}D)"
    exp_neg_c = f"({u3} * {u4} * {2.0**-32}D)"
    r = f"(-ln({exp_neg_r}))"
    c = f"(-ln({exp_neg_c}))"
    b = f"(shiftrightunsigned(xxhash64(term ^ {2 * sample + 1}), 11) * {2.0**-53}D)"
    t = f"if(log_weight = 0, 0, floor(log_weight / {r} + {b}))"
    return f"if((1 - {exp_neg_c}) * {exp_neg_r} <= reach, ln({c}) - {r} * ({t} - {b} + 1), NULL)"
