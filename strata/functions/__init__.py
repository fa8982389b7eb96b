"""Column expressions shared by the operators; all are built-in Spark expressions."""

from strata.functions.columns import (
    AMOUNT_CANDIDATES,
    DATE_CANDIDATES,
    infer_amount_column,
    infer_date_column,
    qcol,
    text_columns,
)
from strata.functions.parse import AMOUNT_TYPE, amount_value, parse_day, to_double
from strata.functions.text import clean_text, fold_lower, fold_upper

__all__ = [
    "AMOUNT_CANDIDATES", "DATE_CANDIDATES", "AMOUNT_TYPE", "amount_value", "clean_text",
    "fold_lower", "fold_upper", "infer_amount_column", "infer_date_column", "parse_day",
    "qcol", "text_columns", "to_double",
]
