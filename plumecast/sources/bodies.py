"""JSON body parsing with strict syntax validation and lenient type handling.

A body that is not exactly one JSON object is rejected, even if it has a valid prefix. In a valid
body, a value of the wrong type becomes null without affecting other values. `from_json` alone
does neither: it keeps the valid prefix of a malformed body, and one bad element nulls an array.
The few bodies it flags as corrupt are reparsed as variants, which is exact but much slower.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flagged",
}


def _to_variant_schema(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _to_variant_schema(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_to_variant_schema(schema.elementType))
    return VariantType()


def _cast_variant(value: Column, schema: DataType) -> Column:
    """Cast variant leaf values to their declared types, without coercing strings to numbers."""
    if isinstance(schema, StructType):
        fields = (
            _cast_variant(value[f.name], f.dataType).alias(f.name) for f in schema
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant(element, schema.elementType)
        )
    actual_type = F.schema_of_variant(value)
    if isinstance(schema, DoubleType):
        return F.when(~actual_type.isin("STRING", "BOOLEAN"), value.try_cast(schema))
    return F.when(actual_type == schema.simpleString().upper(), value.try_cast(schema))


def evaluate_once(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expr))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session so variants keep a duplicate key's last value, as `from_json` does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_body(payloads_df: DataFrame, schema: StructType) -> DataFrame:
    """Add `body`: `payload` parsed with `schema`, or null if it is not a JSON object."""
    allow_duplicate_json_keys(payloads_df.sparkSession)
    # Spark's parsers stop after the first value, so wrap the payload in two sentinels and require
    # exactly one value between them. They contain the payload's hash, so it cannot forge one.
    payload_hash = F.xxhash64("payload").cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), payload_hash, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    items_type = ArrayType(StructType([*schema, StructField("_seal", StringType())]))
    envelope_type = StructType().add("items", items_type).add("flagged", StringType())

    fast_parsed = F.from_json(envelope, envelope_type, _STRICT_JSON)
    variants = F.try_variant_get(
        F.try_parse_json(envelope),
        "$.items",
        _to_variant_schema(items_type).simpleString(),
    )
    items = F.when(F.isnull("_quick.flagged"), F.col("_quick.items")).otherwise(
        _cast_variant(variants, items_type)
    )
    leading, body, trailing = (F.get("_items", index) for index in range(3))
    is_valid = (
        (F.size("_items") == 3)
        & (leading["_seal"] == payload_hash)
        & (trailing["_seal"] == payload_hash)
    )
    return (
        payloads_df.withColumn("_quick", evaluate_once(fast_parsed))
        .withColumn("_items", evaluate_once(items))
        .select(*payloads_df.columns, F.when(is_valid, body).alias("body"))
    )


def with_rejection_reason(parsed_df: DataFrame, feed_error: Column) -> DataFrame:
    """Replace `body` with a rejection `reason`: "empty", "not_json", `feed_error`, or null."""
    reason = (
        F.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty")
        .when(F.isnull("body"), "not_json")
        .otherwise(feed_error)
    )
    return parsed_df.withColumn("reason", reason).drop("body")
