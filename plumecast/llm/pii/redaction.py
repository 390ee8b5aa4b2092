"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    doc_key_columns,
    pack_row,
    unpack_row,
)
from plumecast.llm.pii.candidates import KINDS, find_candidate_spans
from plumecast.llm.pii.model import SpanModel

# Slicing UTF-8 requires a scan from the start; fixed-width UTF-32 can be sliced by byte offset.
_WIDE, _POINT_BYTES = "UTF-32", 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each `doc_id` with the PII `spans` in its full text, sorted by start and then kind.

    Each span has a `kind`, a `start` and exclusive `end` in code points, the model's `probability`
    and `is_base`. Base spans are always kept, even if they overlap. Other candidates are kept if
    they meet their kind's threshold and are not contained in another selected span.

    Null text is treated as empty and has no spans. Rows are deduplicated by id and text, and null
    ids are preserved. Other columns are not read, and empty input returns an empty result.
    """
    return _spans_by_document(documents, model).select(
        key_to_doc_id().alias("doc_id"), "spans"
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null text, duplicate rows and other
    columns are preserved. Runtime is linear in the text length.
    """
    doc_spans = _spans_by_document(documents, model).filter(F.size("spans") > 0)
    joined = documents.select(pack_row(), *doc_key_columns()).join(
        doc_spans, DOC_KEY_COLUMNS, "left"
    )
    text = F.col("row.text")
    # Transform a single-element array so the text is encoded once, not once per replacement.
    encoded = F.when(F.isnotnull("cuts"), F.array(F.encode(text, _WIDE)))
    suffix = text.substr(F.array_max("spans.end").cast("int") + 1, F.length(text))
    redacted = F.concat(F.transform(encoded, _redacted_prefix)[0], suffix)
    row = F.col("row").withField("text", F.coalesce(redacted, text))
    return unpack_row(joined.select(row.alias("row")))


def _redacted_prefix(encoded: Column) -> Column:
    def render_segment(replacement: Column) -> Column:
        start = _POINT_BYTES * replacement["covered"]
        end = _POINT_BYTES * replacement["start"]
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        gap = F.concat(F.lit(_BYTE_ORDER_MARK), encoded.substr(start + 1, end - start))
        return F.concat(
            F.decode(gap, _WIDE), F.lit("["), F.upper(replacement["kind"]), F.lit("]")
        )

    return F.array_join(F.transform("cuts", render_segment), "")


def _spans_by_document(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Aggregate the selected `spans` and their replacement positions (`cuts`) per document.

    Each entry in `cuts` is a span that starts a replacement. Its `covered` field is the maximum
    end offset of the preceding accepted spans.
    """
    is_accepted = F.col("is_base") | model.accepts(F.col("kind"), F.col("probability"))
    kind_index = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias(
        "kind_number"
    )
    span_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        "start",
        F.desc("end"),
        F.desc("is_base"),
        F.desc("probability"),
        "generator_number",
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(F.when(F.col("is_taken"), F.col("end"))).over(preceding_window)
    scored = (
        find_candidate_spans(documents)
        .withColumn("probability", model.probability())
        .withColumn("is_taken", is_accepted)
        .withColumn("covered", F.coalesce(prev_max_end, F.lit(0)).cast("int"))
    )
    is_selected = F.col("is_base") | F.col("is_taken") & (
        F.col("end") > F.col("covered")
    )
    starts_replacement = F.col("is_taken") & (F.col("start") >= F.col("covered"))
    span = F.struct("kind", "start", "end", "probability", "is_base").alias("span")
    replacement = F.struct(F.col("start").cast("int").alias("start"), "covered", "kind")
    spans = F.sort_array(
        F.collect_list(F.when(is_selected, F.struct("start", kind_index, span)))
    )
    replacements = F.sort_array(F.collect_list(F.when(starts_replacement, replacement)))
    return scored.groupBy(*DOC_KEY_COLUMNS).agg(
        spans["span"].alias("spans"), replacements.alias("cuts")
    )
