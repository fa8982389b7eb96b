"""Column-name helpers: quoting, text columns, and metric column inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Amount-like columns, in the order of preference used to pick the measure.
AMOUNT_CANDIDATES = ("amount", "total_amount", "revenue", "order_amount", "quantity")
# Date-like columns, in the order of preference used to pick the day key.
DATE_CANDIDATES = ("order_date", "date", "created_at", "order_ts")


def qcol(name: str) -> Column:
    """A reference to a top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _first_present(columns: list[str], candidates, override: str | None) -> str | None:
    if override is not None:
        return override
    present = set(columns)
    return next((c for c in candidates if c in present), None)


def infer_amount_column(df: DataFrame, override: str | None = None) -> str | None:
    """The measure to sum: the caller's choice, else the first present candidate.

    Names match exactly, case included; ``quantity`` is the last resort.
    """
    return _first_present(df.columns, AMOUNT_CANDIDATES, override)


def infer_date_column(df: DataFrame, override: str | None = None) -> str | None:
    """The day key: the caller's choice, else the first present candidate."""
    return _first_present(df.columns, DATE_CANDIDATES, override)



def schema_of(ddl: str):
    """A StructType from simple ``name type, ...`` text, without a running session.

    Supports the atomic types the tables use and ``array<...>`` of them.
    """
    from pyspark.sql import types as T
    atoms = {"string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(),
             "int": T.IntegerType(), "integer": T.IntegerType(), "double": T.DoubleType(),
             "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType()}

    def parse(t: str):
        t = t.strip().lower()
        if t.startswith("array<") and t.endswith(">"):
            return T.ArrayType(parse(t[6:-1]))
        if t.startswith("decimal(") and t.endswith(")"):
            p, s = t[8:-1].split(",")
            return T.DecimalType(int(p), int(s))
        return atoms[t]

    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, type_text = part.strip().split(None, 1)
        fields.append(T.StructField(name, parse(type_text), True))
    return T.StructType(fields)
