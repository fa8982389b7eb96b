"""Parsing of text fields into typed values, NULL where the text is no value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType

# Money: two decimal places; sums of it widen to DECIMAL(28,2).
AMOUNT_TYPE = DecimalType(18, 2)
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def amount_value(c: Column, data_type: DataType | None = None) -> Column:
    """An amount as DECIMAL(18,2): text is cleaned and read as a decimal number.

    Text that is no number ('n/a', empty) and NULL give NULL. Numeric columns
    are summed in their own type, so they pass through unchanged.
    """
    if data_type is not None and isinstance(data_type, NumericType):
        return c
    return F.trim(c).try_cast(AMOUNT_TYPE)


def to_double(c: Column) -> Column:
    """Decimal text with surrounding white space read as a double; NULL for anything else.

    Words that a cast would take (``NaN``, ``Infinity``) and type suffixes (``12.5d``) are no numbers.
    """
    return F.when(c.cast("string").rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_day(c: Column, data_type: DataType | None = None) -> Column:
    """A calendar day from strict ``YYYY-MM-DD`` text after cleaning.

    Anything else ('unknown', empty, '2024-1-2', '2024-02-30') gives NULL.
    Date and timestamp columns are converted directly.
    """
    if data_type is not None and not isinstance(data_type, StringType):
        return c.try_cast("date")
    text = F.trim(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
