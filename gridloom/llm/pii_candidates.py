"""PII candidate span generation and feature extraction, all in Spark SQL.

The patterns are possessive and anchored to the start of a run, so a very long run of digits or letters is matched in
linear time without overflowing the stack.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm.documents import DOCUMENT_KEY, document_key_columns, text_or_empty

KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. `base` matches that pass validation are always PII; non-base matches are candidates."""

    kind: str
    pattern: str
    base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) |\.)"
_with_boundaries = "(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", base=True),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", base=True),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", base=True),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++(?!{_AT_PATTERN})",
    ),
    CandidateGenerator(
        "ip", _with_boundaries(rf"\d{{1,3}}(?:{_DOT_PATTERN}\d{{1,3}}){{3}}")
    ),
    CandidateGenerator(
        "ip", _with_boundaries(r"\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}")
    ),
    CandidateGenerator(
        "card",
        _with_boundaries(
            r"\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}[ .-]\d{6}[ .-]\d{5}"
        ),
    ),
    CandidateGenerator(
        "phone",
        _with_boundaries(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        ),
    ),
    CandidateGenerator("phone", _with_boundaries(r"[+(]?\d[ ()./\d-]{6,16}\d")),
)

# Prefilters: every non-email match contains the first pattern, and every email match contains the second.
_DIGIT_PATTERN = r"[\d:]"
_DOTTED_PATTERN = r"\.[A-Za-z0-9\])}-]|[Dd][Oo][Tt][ \])}]"

_CONTEXT_CHARS = 32
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_FEATURE_CAP = 63

# Context keywords that precede each PII kind, keywords that precede non-PII values, and units that follow amounts.
_CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
}
_OTHER_CUES = "order|invoice|isbn|serial|version|build|ticket|tracking|id|ref|total|date|time|page|see|look|hosted"
_UNITS = "%|€|usd|eur|kg|km|kwh|bytes|units|ms"


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per document and candidate span, with `kind`, `base` and the columns from `features`.

    `start` and `end` are code point offsets; `byte_start` and `byte_end` are byte offsets. Spans from different
    generators may overlap.
    """
    text = F.col("text")

    def find_matches(is_email: bool) -> Column:
        generator_indices = [
            index
            for index, generator in enumerate(GENERATORS)
            if (generator.kind == "email") == is_email
        ]
        matches = F.concat(*(_matches(text, index) for index in generator_indices))
        return F.when(
            text.rlike(_DOTTED_PATTERN if is_email else _DIGIT_PATTERN), matches
        ).otherwise(F.array())

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "generator").orderBy("place")
    return (
        docs.select(*document_key_columns(), text_or_empty().alias("text"))
        .select(
            *DOCUMENT_KEY, F.inline(F.concat(find_matches(True), find_matches(False)))
        )
        .distinct()
        .withColumns(features())
        .withColumns(
            {
                "end": F.sum("chars").over(cumulative_window),
                "byte_end": F.sum("bytes").over(cumulative_window),
            }
        )
        .filter(~F.col("base") | (F.col("passes_check") == 1))
        .select(
            *DOCUMENT_KEY,
            "kind",
            "base",
            (F.col("end") - F.length("match")).cast("int").alias("start"),
            F.col("end").cast("int"),
            (F.col("byte_end") - F.octet_length("match"))
            .cast("int")
            .alias("byte_start"),
            F.col("byte_end").cast("int"),
            *features(),
        )
    )


def features() -> dict[str, Column]:
    """Return capped integer features that describe the format of a `match` and the context `before` and `after` it."""
    kind = F.col("kind")
    match = F.col("match")
    before = F.lower("before")
    after = F.lower("after")
    digits = F.regexp_replace(match, r"\D", "")

    def count_occurrences(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"\b(?:{cues})\b\D*$")

    passes_check = (
        F.when(
            kind == "ip",
            F.regexp_replace(match, _DOT_PATTERN, ".").rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
            ),
        )
        .when(
            kind == "card",
            F.when(
                F.length(digits).between(14, 19), luhn_sum(digits) % 10 == 0
            ).otherwise(False),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )
    raw_features = {
        "proposer": F.col("generator"),
        "passes_check": passes_check,
        "n_chars": F.length(match),
        "n_digits": F.length(digits),
        "n_groups": count_occurrences("[A-Za-z0-9]+"),
        "first_group": F.length(F.regexp_extract(match, "[A-Za-z0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(match), "[A-Za-z0-9]+", 0)),
        "first_digit": F.greatest(F.ascii(digits) - ord("0"), F.lit(0)),
        "n_dots": count_occurrences(r"\."),
        "n_dashes": count_occurrences("-"),
        "n_blanks": count_occurrences(" "),
        "n_slashes": count_occurrences("/"),
        "n_brackets": count_occurrences(r"[\[({]"),
        "has_plus": match.startswith("+"),
        "has_at_sign": match.contains("@"),
        "has_gap": match.contains("::"),
        "spells_dot": match.rlike(r"(?i)\bdot\b"),
        "holds_date": match.rlike(
            r"(?<!\d)(?:(?:19|20)\d\d[./-][012]\d|[0-3]\d[./](?:19|20)\d\d)"
        ),
        "own_cue": F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(cues))
                for name, cues in _CUES.items()
            )
        ),
        "other_cue": is_preceded_by(_OTHER_CUES) | before.rlike("[$€£#=] ?$"),
        "unit_follows": after.rlike(rf"^ ?(?:{_UNITS})(?![a-z])"),
        "part_of_number": before.rlike(r"\d[.,:/-]$") | after.rlike(r"^[.,:/-]\d"),
    }
    return {
        name: F.least(value.cast("int"), F.lit(_FEATURE_CAP))
        for name, value in raw_features.items()
    }


def luhn_sum(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matches with context, and the `chars` and `bytes` from the previous match's end to their own."""
    generator = GENERATORS[generator_index]

    def build_match_struct(gaps: Column, match: Column, index: Column) -> Column:
        gap = gaps[index]
        fields = {
            "generator": F.lit(generator_index),
            "kind": F.lit(generator.kind),
            "base": F.lit(generator.base),
            "place": index,
            "match": match,
            "before": F.right(gap, F.lit(_CONTEXT_CHARS)),
            "after": F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)),
            "chars": F.length(gap) + F.length(match),
            "bytes": F.octet_length(gap) + F.octet_length(match),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def add_context(matches: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        match_structs = bind_once(
            gaps,
            lambda gaps: F.transform(
                matches, lambda match, index: build_match_struct(gaps, match, index)
            ),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), add_context
    )
