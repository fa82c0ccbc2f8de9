"""Strict parsing of JSON documents stored in a string column."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomised so that it cannot collide with a key in an input document.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse the declared `fields`, returning null unless the text is exactly one JSON object matching their types.

    On its own, `from_json` returns partial results for a truncated document and ignores trailing content. To detect
    both, the text is wrapped in an array and followed by a sentinel, which parses as the second element only if the
    text ends where its object does. A field declared as `string` accepts any JSON value.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, fault string",
        _STRICT_JSON,
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed.fault.isNull() & F.get(parsed[_SENTINEL], 1)[_SENTINEL]
        return F.when(is_valid, parsed[_SENTINEL][0].dropFields(_SENTINEL))

    return bind_once(envelope, extract_payload)
