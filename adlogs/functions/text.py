"""Whitespace trimming, column name normalisation and identifier quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone only removes spaces."""
    # Most values start and end with visible ASCII, and checking that is cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.right(text, F.lit(1)).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise_column_name(name: str) -> str:
    """Normalise a column name: `` Ad ID `` becomes ``ad_id``."""
    return name.lstrip(BYTE_ORDER_MARK).strip(WHITE_SPACE).lower().replace(" ", "_")


def normalised_header_field(name: Column) -> Column:
    """Apply the rules of ``normalise_column_name`` to column values, such as CSV header fields."""
    trimmed = F.btrim(F.ltrim(name, F.lit(BYTE_ORDER_MARK)), F.lit(WHITE_SPACE))
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
