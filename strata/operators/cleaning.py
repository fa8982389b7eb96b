"""Column cleaning: text trimming and numeric coercion, one projection each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from strata.functions import clean_text, qcol, text_columns, to_double


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces and turn empty text into NULL.

    ``columns=None`` means every top-level string column, keys included.
    Unknown names and non-string columns are skipped; column order is kept.
    Cleaning is idempotent.
    """
    strings = set(text_columns(df))
    wanted = text_columns(df) if columns is None else columns
    targets = [c for c in wanted if c in strings]
    if not targets:
        return df
    return df.withColumns({c: clean_text(qcol(c)) for c in targets})


def coerce_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Read the named columns as doubles, NULL where the text is no number.

    ``columns=None`` returns the table unchanged; unknown names are skipped.
    """
    if not columns:
        return df
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = [c for c in columns if c in fields]
    if not targets:
        return df
    return df.withColumns({c: to_double(qcol(c)) if isinstance(fields[c], StringType)
                           else qcol(c).cast("double") for c in targets})
