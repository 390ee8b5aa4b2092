"""Small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ñé".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Build a DataFrame with an integer ID and string columns (default: `doc_id`, `text`)."""
    names = columns or ("doc_id", "text")
    schema = pa.schema(
        [(name, pa.string() if i else pa.int64()) for i, name in enumerate(names)]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' temporary ones, plus a dotted name and a map."""
    names = (
        "row doc_key variant start end anchor bytes node label size bucket digest partition cell "
        "position place found origin copies chance block words spans kind value _position a.b"
    )
    extra_cols = [F.lit(name).alias(name) for name in names.split()]
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("count"))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
