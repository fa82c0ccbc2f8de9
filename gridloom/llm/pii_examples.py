"""Labelled examples for an unlabelled corpus: synthetic PII and hard negatives, inserted into snippets of its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm.documents import text_or_empty
from gridloom.llm.pii_candidates import luhn_sum

# The alphabet for each template placeholder. A trailing ! is a valid Luhn check digit; a trailing ? is an invalid one.
_ALPHABETS = {
    "#": "0123456789",
    "^": "23456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789abcdef",
}

_EMAIL_CUES = ("email:", "contact", "write to", "mail")
_CARD_CUES = ("card", "Visa:", "credit card number")
_PHONE_CUES = ("call", "Phone:", "Tel.", "fax", "call me on", "Telefon")
_OTHER_CUES = (
    "order",
    "invoice no.",
    "serial",
    "ticket #",
    "tracking",
    "ref",
    "id:",
    "ISBN",
)
_NEUTRAL_CUES = ("", "", "", "7")
_LINK_CUES = (*_NEUTRAL_CUES, "see", "look")
_DATE_CUES = (*_NEUTRAL_CUES, "date")
_AMOUNT_CUES = (*_NEUTRAL_CUES, "total", "$")

# Each entry is (kind, preceding cue words, templates). An empty kind marks negative (non-PII) examples.
_TEMPLATE_FAMILIES = (
    (
        "email",
        _NEUTRAL_CUES + _EMAIL_CUES,
        (
            "~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~.org",
            "~~~~##{at}~~~~{dot}de",
        ),
    ),
    (
        "email",
        _NEUTRAL_CUES + _EMAIL_CUES,
        ("~~~~~ at ~~~~~ dot com", "~~~~~~ @ ~~~~~~~.net", "~~~.##@~~~~#.~~~~~~~.com"),
    ),
    (
        "ip",
        (*_NEUTRAL_CUES, "host", "IP"),
        (
            "1##[.]^#[.]#[.]1##",
            "^#.1##.^#[.]^#",
            "^#.1##.1##.^#",
            "^# dot # dot # dot ^#",
        ),
    ),
    (
        "ip",
        (*_NEUTRAL_CUES, "host", "IP"),
        ("2***:***::*", "fe80::****:****", "2***:****:****:****:****:****:****:****"),
    ),
    (
        "card",
        _NEUTRAL_CUES + _CARD_CUES,
        ("4##############!", "5### #### #### ###!", "4###-####-####-###!"),
    ),
    (
        "card",
        _NEUTRAL_CUES + _CARD_CUES,
        ("37## ###### ####!", "4###.####.####.###!", "6011###########!"),
    ),
    (
        "phone",
        _NEUTRAL_CUES + _PHONE_CUES,
        ("(^##) ^##-####", "^##-^##-####", "^##.^##.####", "+1 (^##) ^##-####"),
    ),
    (
        "phone",
        _NEUTRAL_CUES + _PHONE_CUES,
        ("+^# ## #### ####", "0^ ## ## ## ##", "(0^#) #### ####", "+1-^##-^##-####"),
    ),
    (
        "phone",
        _PHONE_CUES,
        (
            "^##^######",
            "^## ^## ####",
            "0^# ########",
            "0^##/######",
            "^##-####",
            "^## ### ###",
        ),
    ),
    (
        "",
        _LINK_CUES,
        (
            "~~~~~~ at ~~~~~~~.com",
            "~~~ at ~~~~.~~~~~",
            "~~~~. at ~~~~~~~~.~~",
            "~~ at #.##",
        ),
    ),
    (
        "",
        (*_NEUTRAL_CUES, "version", "build"),
        ("#.#.9##.#", "#.#.#.#.#.##", "9##.###.###.###", "1#.#.#####.####"),
    ),
    ("", (*_NEUTRAL_CUES, "time"), ("1#:3#:2#", "#:1#:##", "0#:4#:5#:###", "1#:##:##")),
    (
        "",
        _NEUTRAL_CUES + _OTHER_CUES,
        (
            "4##############?",
            "#### #### #### ###?",
            "17###########",
            "^################?",
        ),
    ),
    (
        "",
        _NEUTRAL_CUES + _OTHER_CUES,
        ("##########", "########", "978-#-###-#####-#", "#####-####", "###-#######-##"),
    ),
    (
        "",
        _OTHER_CUES,
        (
            "^##-^##-####",
            "^## ^## ####",
            "9##############!",
            "^##-####",
            "0^# ########",
        ),
    ),
    (
        "",
        _DATE_CUES,
        (
            "20##-0^-1#",
            "1#.0^.20##",
            "0^/2#/19##",
            "19##-20##",
            "20##-1#-2# 1#:##",
            "(19##) ##-##",
        ),
    ),
    (
        "",
        _AMOUNT_CUES,
        (
            "^ ### ### ###",
            "^#####.##",
            "#.########",
            "## ## ## ##",
            "^## ### ###",
            "# # # # #",
        ),
    ),
    (
        "",
        _NEUTRAL_CUES,
        (
            "^## ^## #### units",
            "^######### bytes",
            "^#.###.### EUR",
            "1##############!",
            "#### #### ####",
        ),
    ),
)


def generate_synthetic_examples(docs: DataFrame, count: int = 8000) -> DataFrame:
    """Generate `count` short texts with `doc_id` and `spans`, which lists the `kind`, `start` and `end` of any PII.

    Each text is one synthetic value surrounded by words from a document, or without them if the corpus is too small.
    """
    snippet = F.regexp_replace(F.left(text_or_empty(), F.lit(48)), r"\P{L}+", " ")
    example_id = F.pmod(F.xxhash64(snippet), F.lit(count))
    snippets = (
        docs.select(example_id.alias("doc_id"), snippet.alias("words"))
        .groupBy("doc_id")
        .agg(F.min("words"))
    )
    examples = (
        docs.sparkSession.range(count)
        .toDF("doc_id")
        .join(snippets.toDF("doc_id", "words"), "doc_id", "left")
    )

    def sample_from_family(
        kind: str, cues: tuple[str, ...], templates: tuple[str, ...]
    ) -> Column:
        cue = _choose_by_hash(F.lit(list(cues)), F.lit("cue"))
        template = _choose_by_hash(F.lit(list(templates)), F.lit("format"))
        return F.struct(
            F.lit(kind).alias("kind"), cue.alias("cue"), template.alias("format")
        )

    prefix = F.concat(F.trim(F.concat_ws(" ", "words", "family.cue")), F.lit(" "))
    suffix = F.concat_ws(
        " ", _choose_by_hash(F.lit(["", "", ".", ","]), F.lit("tail")), "words"
    )
    start = F.length(prefix)
    kind = F.col("family.kind")
    span = F.struct(
        kind.alias("kind"),
        start.alias("start"),
        (start + F.length("value")).alias("end"),
    )
    return (
        examples.withColumn(
            "family",
            _choose_by_hash(
                F.array(
                    *(sample_from_family(*family) for family in _TEMPLATE_FAMILIES)
                ),
                F.lit("family"),
            ),
        )
        .withColumn("value", _fill_template(F.col("family.format")))
        .select(
            "doc_id",
            F.concat(prefix, "value", suffix).alias("text"),
            F.when(kind != "", F.array(span)).alias("spans"),
        )
    )


def _choose_by_hash(options: Column, salt: Column) -> Column:
    return bind_once(
        options,
        lambda values: values[
            F.pmod(F.xxhash64("doc_id", salt), F.size(values)).cast("int")
        ],
    )


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        cases = (
            F.when(
                char == placeholder,
                _choose_by_hash(F.split(F.lit(alphabet), ""), index),
            )
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return F.coalesce(*cases, char)

    def fill_check_digit(value: Column) -> Column:
        checksum_error = value.endswith("?").cast("int")
        check_digit = F.pmod(
            checksum_error
            - luhn_sum(F.concat(F.regexp_replace(value, r"\D", ""), F.lit("0"))),
            F.lit(10),
        )
        return F.regexp_replace(value, F.lit("[!?]$"), check_digit.cast("string"))

    return bind_once(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )
