"""Text normalisation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Strip U+0020 spaces at both ends; an empty result becomes NULL.

    Spark's one-argument ``trim`` removes only the space character, so tabs,
    newlines and no-break spaces are kept, as are inner spaces and case.
    """
    return F.nullif(F.trim(c), F.lit(""))


def fold_lower(c: Column) -> Column:
    """Case-insensitive label: cleaned text in lower case (NULL stays NULL)."""
    return F.lower(clean_text(c))


def fold_upper(c: Column) -> Column:
    """Case-insensitive code: cleaned text in upper case (NULL stays NULL)."""
    return F.upper(clean_text(c))
