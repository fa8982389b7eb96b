"""DuckDB statements that state what a query returns, used to test the Spark plans.

Each query's statement lives in ``sql/<query>.sql`` and may use the shared
views of ``sql/views/`` (cleaned and deduplicated tables, parsed facts);
``oracle_statement`` prepends those views as WITH clauses. They run over the
raw tables registered under their own names.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared views in dependency order.
VIEW_ORDER = (
    "silver_customers", "silver_products", "silver_regions", "clean_orders", "clean_order_updates",
    "silver_orders", "merged_orders", "orders_enriched", "order_facts", "enriched_facts", "merged_facts",
    "customer_versions",
)


@lru_cache(maxsize=None)
def _read(path: Path) -> str:
    text = path.read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def oracle_names() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_statement(name: str) -> str:
    """The full statement for query ``name``, shared views included."""
    return compose(_read(SQL_DIR / f"{name}.sql"))


def read_statement(path: Path | str) -> str:
    """A statement file without its comment lines."""
    return _read(Path(path))


def compose(body: str) -> str:
    """Prepend the shared views to a statement over the raw tables."""
    views = ",\n".join(f"{v} AS (\n{_read(SQL_DIR / 'views' / f'{v}.sql')}\n)" for v in VIEW_ORDER)
    if body[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {views},\n{body[15:]}"
    if body[:5].upper() == "WITH ":
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"
