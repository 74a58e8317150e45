"""Normalisation of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# The code points with Unicode's White_Space property. Spark's default trim removes only U+0020.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII; checking is twice as fast as trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, preserving empty strings."""
    return F.lower(strip_whitespace(text))


def cleaned(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.nullif(normalized(text), F.lit(""))


def clean_columns(*names: str) -> list[Column]:
    """Apply ``cleaned`` to each column, preserving its name."""
    return [cleaned(name).alias(name) for name in names]
