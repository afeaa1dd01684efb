"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader applies a single schema to every file, cannot distinguish too few fields from
too many, and does not detect unclosed quotes. Loading exports requires all three capabilities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
# A field with an unclosed quote consumes the rest of the line.
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES})?+[^,]*+)'
_CLOSED_FIELD = rf'\A"({_INSIDE_QUOTES})"([^,]*+)'


def is_blank(line: Column) -> Column:
    """Return true if a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A quote is only special at the start of a field.

    A field with an unclosed quote is null. This can only happen to the last field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(fields: Column) -> Column:
    """Return true if the result of ``split_fields`` has a field with an unclosed quote."""
    return F.element_at(fields, -1).isNull()


def is_missing_sql(field: str) -> str:
    """Build a SQL predicate that checks whether a field exactly matches a missing-value token."""
    return f"({field} IN {MISSING_TOKENS})"


def null_if_missing(field: str) -> Column:
    """Return the SQL expression ``field`` unchanged, or null if it is a missing-value token."""
    return F.expr(f"if({is_missing_sql(field)}, NULL, {field})")


def _unquote(field: Column) -> Column:
    without_quotes = F.replace(field, F.lit('"'))
    quoted_text, suffix = (
        F.regexp_extract(field, _CLOSED_FIELD, group) for group in (1, 2)
    )
    unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return (
        F.when(~field.startswith('"'), field)
        .when(
            F.octet_length(field) - F.octet_length(without_quotes) == 2, without_quotes
        )
        .when(field.rlike(_CLOSED_FIELD), unescaped)
    )
