"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader and ``from_csv`` apply a single schema by position, which misreads files whose
columns differ in order and number. These expressions leave column mapping to the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Grammar shared by file splitting and parsing. A field is quoted only if it starts with a quote
# that is later closed. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_TEXT = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{QUOTED_TEXT})?+[^,\r\n]*+"
RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE = rf"(?!\A{BYTE_ORDER_MARK})(?=[^\r\n]){RECORD}"


def csv_lines(text: Column) -> Column:
    """Split CSV text into non-blank lines, including the header. Quoted newlines are preserved."""
    return F.regexp_extract_all(text, F.lit(_LINE), 0)


def has_csv_line(text: Column) -> Column:
    """Check whether ``csv_lines`` would return at least one line."""
    return text.rlike(_LINE)


def csv_header(text: Column) -> Column:
    """Extract the column names from the header without splitting the rest of the file."""
    return F.transform(csv_fields(F.regexp_extract(text, _LINE, 0)), csv_value)


def csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(
            field.startswith('"') & field.endswith('"'),
            F.regexp_replace(unquoted, '""', '"'),
        )
        .otherwise(field)
    )
