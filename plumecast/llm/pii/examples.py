"""Synthetic labelled sentences for bootstrapping a model without hand-annotated data.

Each sentence contains one generated value: either PII or a hard negative, such as a number or code
that resembles PII.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm.pii.candidates import CUES, OTHER_CUES

NUM_EXAMPLES = 8000

# Template placeholders; each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_PREFIXES = (
    "",
    "Please note ",
    "and so the ",
    "Wie besprochen, ",
    "Voici le ",
    "It was late.\n",
)
_SEPARATORS = (" ", ": ", " is ", " no. ", " = ", ' = "')
_SUFFIXES = (
    "",
    ".",
    ", thanks.",
    " as agreed",
    '" and more',
    "\nNext line",
    " y nada más",
)


class _Format(NamedTuple):
    """A value's `kind` (None for non-PII), template, and percentage of examples with a cue word."""

    kind: str | None
    shape: str
    announced: int


_FORMATS = (
    _Format("email", "?????.???? [at] ?????? [dot] org", 50),
    _Format("email", "??????(at)???????.net", 50),
    _Format("email", "????? at ??????? dot com", 60),
    _Format("email", "??????##@?????.com", 50),
    _Format("ip", "1##.##.1##.#", 50),
    _Format("ip", "2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%", 50),
    _Format("ip", "2001:db8::%%%%:%%%", 50),
    _Format("card", "#### #### #### ####", 50),
    _Format("card", "####-####-####-####", 50),
    _Format("card", "################", 100),
    _Format("phone", "(###) ###-####", 40),
    _Format("phone", "###-###-####", 60),
    _Format("phone", "###.###.####", 70),
    _Format("phone", "0# ## ## ## ##", 70),
    _Format("phone", "0### #######", 100),
    _Format("phone", "0## #### ####", 100),
    _Format("phone", "##########", 100),
    _Format("phone", "+## ## #### ####", 50),
    _Format("national_id", "###-##-####", 60),
    _Format("national_id", "#########", 100),
    _Format("iban", "^^## #### #### #### #### ##", 60),
    _Format("iban", "^^##^^^^##############", 60),
    _Format("birth_date", "19##-0#-1#", 100),
    _Format("birth_date", "1#.0#.19##", 100),
    _Format("birth_date", "#/2#/19##", 100),
    _Format("secret", "%" * 40, 100),
    _Format("secret", "%" * 32, 100),
    _Format("secret", "??_" + "*" * 30 + "#", 80),
    _Format("secret", "^^^^#^^#^^^#^^^^#^^^", 100),
    _Format(None, "%" * 40, 50),
    _Format(None, "%" * 64, 50),
    _Format(None, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", 30),
    _Format(None, "?????-??????-20##-???????-????", 10),
    _Format(None, "??????_????????_v#_??????", 10),
    _Format(None, "20##-0#-1#", 30),
    _Format(None, "1#.0#.20##", 30),
    _Format(None, "#/2#/19##", 30),
    _Format(None, "20##-0#-1# 1#:3#:0#", 30),
    _Format(None, "19##-20##", 20),
    _Format(None, "###-###", 50),
    _Format(None, "## ### ###", 30),
    _Format(None, "### ### ### ###", 30),
    _Format(None, "##.######", 10),
    _Format(None, "978-#-###-#####-#", 70),
    _Format(None, "#.#.9###.##", 70),
    _Format(None, "################", 40),
    _Format(None, "###-###-####", 100),
    _Format(None, "###-##-####", 100),
    _Format(None, "######################", 50),
    _Format(None, "#############", 40),
    _Format(None, "##########", 40),
    _Format(None, "#########", 40),
    _Format(None, "####", 20),
    _Format(None, "+#.##", 10),
    _Format(None, "look at ??????.??? dot", 10),
)


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` rows of `doc_id`, `text` and ground-truth `spans` for `fit_model`."""

    def random_int(salt: str, bound: Column | int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64("doc_id", F.lit(seed), F.lit(salt), *extra_cols), bound
        ).cast("int")

    def random_choice(salt: str, options: Column) -> Column:
        return F.get(options, random_int(salt, F.size(options)))

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(F.when(char == key, chars) for key, chars in _ALPHABETS.items()), char
        )
        return alphabet.substr(
            random_int("sign", F.length(alphabet), position) + 1, F.lit(1)
        )

    formats = [
        {**fmt._asdict(), "cues": CUES.get(fmt.kind, OTHER_CUES)} for fmt in _FORMATS
    ]
    schema = "array<struct<kind: string, shape: string, announced: int, cues: array<string>>>"
    sampled_format = random_choice(
        "format", F.from_json(F.lit(json.dumps(formats)), schema)
    )
    templates = (
        spark.range(num_examples)
        .toDF("doc_id")
        .select("doc_id", F.inline(F.array(sampled_format)))
    )

    cue = F.concat(
        random_choice("cue", F.col("cues")),
        random_choice("link", F.lit(list(_SEPARATORS))),
    )
    has_cue = random_int("announced", F.lit(100)) < F.col("announced")
    prefix = F.concat_ws(
        "", random_choice("opening", F.lit(list(_PREFIXES))), F.when(has_cue, cue)
    )
    value = F.array_join(F.transform(F.split("shape", ""), fill_placeholder), "")
    start = F.length(prefix).cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("shape")).alias("end")
    )
    return templates.select(
        "doc_id",
        F.concat(prefix, value, random_choice("closing", F.lit(list(_SUFFIXES)))).alias(
            "text"
        ),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )
