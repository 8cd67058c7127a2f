"""Strict parsing of JSON arrays stored in a column, with no partial results."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_json_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields from a JSON array of objects, returning null for any other input.

    Fields are read as strings, so unquoted integers keep full precision (up to Spark's 1,000-digit
    parser limit) and a value of an unexpected type does not affect other values. By itself,
    ``from_json`` accepts a single object as an array and ignores content after the closing bracket.
    To reject both cases, the text is wrapped in an envelope, directly between two copies of a
    random sentinel that the input cannot forge.
    """
    fields = fields or ["unused"]
    record_schema = ", ".join(f"`{name}`: string" for name in fields)
    sentinel = uuid.uuid4().hex
    suffix = f",{json.dumps([{fields[0]: sentinel}])}]}}"
    envelope = F.from_json(
        F.concat(F.lit(f'{{"{sentinel}":['), text, F.lit(suffix)),
        f"`{sentinel}` array<array<struct<{record_schema}>>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        records, trailer = (F.get(parsed[sentinel], index) for index in range(2))
        is_well_formed = parsed["unparsed"].isNull() & (
            F.get(trailer, 0)[fields[0]] == sentinel
        )
        return F.when(is_well_formed & F.forall(records, F.isnotnull), records)

    # Bind the result to a lambda variable so the JSON is parsed once rather than per reference.
    return F.transform(F.array(envelope), extract_records_if_valid)[0]


def parse_json_fragment(
    text: Column, fields: Sequence[str], is_first: Column, is_last: Column
) -> Column:
    """Apply ``parse_json_records`` to one fragment of an array split after some of its commas.

    The fragment is padded with empty placeholder records to form a complete array, and the padding
    is removed after parsing. All fragments parse if and only if the full text does, in which case
    they yield the same records.
    """
    prefix = F.when(is_first, "").otherwise("[{},")
    suffix = F.when(is_last, "").otherwise("{}]")
    n_before = (~is_first).cast("int")
    n_after = (~is_last).cast("int")

    def strip_padding(padded: Column) -> Column:
        return F.slice(padded, 1 + n_before, F.size(padded) - n_before - n_after)

    return F.transform(
        F.array(parse_json_records(F.concat(prefix, text, suffix), fields)),
        strip_padding,
    )[0]
