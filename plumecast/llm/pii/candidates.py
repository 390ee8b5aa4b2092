"""Proposing spans that might be personal data, and describing each by format and context."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns, text_or_empty

_BEFORE_CHARS, _AFTER_CHARS = 32, 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.transform(
        F.split(F.reverse(_digits(value)), ""), lambda digit: F.ascii(digit) - 48
    )
    terms = F.transform(
        digits,
        lambda d, at: F.when(at % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
    return F.when(F.length(_digits(value)).between(12, 19), total % 10 == 0).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(
        parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255")
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _passes_mod_97(value: Column) -> Column:
    turned = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    codes = F.transform(F.split(turned, ""), lambda sign: F.ascii(sign))

    def append(rest: Column, code: Column) -> Column:
        return (
            F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55)
            % 97
        )

    return F.aggregate(codes, F.lit(0), append) == 1


def _has_all_ipv6_groups(value: Column) -> Column:
    return value.contains("::") | (F.regexp_count(value, F.lit(":")) == 7)


def _always_valid(_: Column) -> Column:
    return F.lit(True)


class CandidateGenerator(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches are candidates of one `kind`.

    It runs only on texts that have its `trigger`. The `check` of a match's form is a feature, and
    for a *base* generator a match that passes it is personal data whatever the model says.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] = _always_valid
    is_base: bool = False


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) )"
_SPELLED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_TRIGGERS = {
    "has_digit": "[0-9]",
    "has_at": "@",
    "has_spelled": r"(?i)[\[(]at[\])]|[ \[(]dot[ \])]",
}

# Possessive loops and look-behinds keep all patterns linear and off the stack on endless runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    CandidateGenerator(
        "ip", "has_digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets, True
    ),
    CandidateGenerator(
        "card", "has_digit", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn, True
    ),
    CandidateGenerator(
        "phone", "has_digit", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_length, True
    ),
    CandidateGenerator(
        "email",
        "has_spelled",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_SPELLED_AT}[\w-]++(?:{_SPELLED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _has_all_ipv6_groups,
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<!\d)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
        _passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}+(?:[ .-]\d{2,4}+){0,3}+(?!\d)",
        _has_phone_length,
    ),
    CandidateGenerator(
        "national_id", "has_digit", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3})?\b",
        _passes_mod_97,
    ),
    CandidateGenerator(
        "birth_date",
        "has_digit",
        r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\d)",
    ),
    CandidateGenerator(
        "secret", "has_digit", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
BASE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.is_base)

# Words that announce personal data of each kind, and words that announce other numbers and codes.
CUES = {
    "email": ("e-mail", "email", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login from"),
    "card": ("card", "credit", "debit", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "passport", "national id"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "token",
        "secret",
        "password",
        "key",
        "bearer",
        "credential",
        "passwort",
    ),
}
OTHER_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "part",
        "page",
        "pages",
    ),
    *(
        "commit",
        "checksum",
        "hash",
        "total",
        "published",
        "updated",
        "section",
        "timestamp",
    ),
)


def _preceded_by(words: tuple[str, ...]) -> Column:
    return F.col("before").rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


def _case_by_generator(choose: Callable[[CandidateGenerator], Column]) -> Column:
    cases = (
        F.when(F.col("generator") == n, choose(entry))
        for n, entry in enumerate(GENERATORS)
    )
    return F.coalesce(*cases)


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern))


# What the model knows of a candidate `value` and the text `before` and `after` it.
_FEATURES: dict[str, Callable[[], Column]] = {
    "generator_number": lambda: F.col("generator"),
    "passes_check": lambda: F.col("is_checked"),
    "characters": lambda: F.length("value"),
    "digits": lambda: _count_matches("[0-9]"),
    "letters": lambda: _count_matches("[A-Za-z]"),
    "capitals": lambda: _count_matches("[A-Z]"),
    "groups": lambda: _count_matches("[A-Za-z0-9]+"),
    "dots": lambda: _count_matches(r"\."),
    "has_brackets": lambda: F.col("value").rlike(r"[\[(]"),
    "has_cue": lambda: _case_by_generator(
        lambda generator: _preceded_by(CUES[generator.kind])
    ),
    "has_other_cue": lambda: _preceded_by(OTHER_CUES),
    "is_assigned": lambda: F.col("before").rlike(r"""[=:] ?["']?\z"""),
    "is_glued": lambda: (
        F.col("before").rlike(r"(?:[\w/]|\w[.-])\z")
        | F.col("after").rlike(r"^[./-]?\w")
    ),
}
FEATURES = tuple(_FEATURES)


def find_candidate_spans(documents: DataFrame) -> DataFrame:
    """All candidates: the document's identity, `kind`, `start`, `end`, `is_base` and `FEATURES`.

    Positions count code points, and `end` is exclusive. A document without candidates has one row
    with a null `kind`. Only the matches and their surroundings are shuffled, and those of repeated
    rows are reduced on the map side.
    """
    running = Window.partitionBy(*DOC_KEY_COLUMNS, "generator").orderBy("number")
    matches = (
        _matches(documents)
        .distinct()
        .repartition(*DOC_KEY_COLUMNS)
        .withColumn("end", F.sum(F.col("skipped") + F.length("value")).over(running))
        .withColumn(
            "is_checked", _case_by_generator(lambda entry: entry.check(F.col("value")))
        )
    )
    return matches.select(
        *DOC_KEY_COLUMNS,
        _case_by_generator(lambda entry: F.lit(entry.kind)).alias("kind"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (
            _case_by_generator(lambda entry: F.lit(entry.is_base)) & F.col("is_checked")
        ).alias("is_base"),
        *(feature().cast("double").alias(name) for name, feature in _FEATURES.items()),
    )


def _matches(documents: DataFrame) -> DataFrame:
    """SQL tells no match's position, but splitting by the pattern gives the gaps between them."""
    text = text_or_empty()
    triggers = (text.rlike(pattern).alias(name) for name, pattern in _TRIGGERS.items())
    texts = documents.select(*doc_key_columns(), text.alias("text"), *triggers)
    scans = [
        F.when(
            F.col(generator.trigger) & F.col("text").rlike(generator.pattern),
            F.struct(
                F.lit(number).alias("generator"),
                F.regexp_extract_all("text", F.lit(generator.pattern), 0).alias(
                    "values"
                ),
                F.split("text", generator.pattern).alias("gaps"),
            ),
        )
        for number, generator in enumerate(GENERATORS)
    ]
    scanned = texts.select(
        *DOC_KEY_COLUMNS, F.inline_outer(F.array_compact(F.array(*scans)))
    )
    matches = scanned.select("*", F.posexplode_outer("values").alias("number", "value"))
    before = F.get("gaps", "number")
    after = F.get("gaps", F.col("number") + 1)
    return matches.select(
        *DOC_KEY_COLUMNS,
        "generator",
        "number",
        "value",
        F.length(before).alias("skipped"),
        F.right(before, F.lit(_BEFORE_CHARS)).alias("before"),
        F.left(after, F.lit(_AFTER_CHARS)).alias("after"),
    )
