"""Where the jobs read and write: the input folder, three layer folders and table names."""

from __future__ import annotations

from dataclasses import dataclass, field

# File-name pattern of each raw feed under the input folder.
DEFAULT_FEEDS = {
    "customers": "raw_customers*.parquet",
    "orders": "raw_orders*.parquet",
    "products": "raw_products*.parquet",
    "regions": "raw_regions*.parquet",
}

# Silver tables, in the order the silver job writes them.
SILVER_TABLES = ("customers", "products", "regions", "orders", "orders_enriched")

# Gold tables, in the order the gold job writes them.
GOLD_TABLES = ("revenue_by_region", "top_products", "customer_lifetime_value", "order_counts",
               "orders_by_date")


LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Layout:
    """Folders, file patterns and table names of one deployment.

    ``names`` gives tables their names by layer and entity; a table that it
    leaves out is called ``<layer>_<entity>``.
    """

    input_dir: str
    bronze_dir: str
    silver_dir: str
    gold_dir: str
    feeds: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_FEEDS))
    fmt: str = "parquet"
    names: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, settings: dict) -> "Layout":
        """A layout from plain settings, such as a JSON file holds.

        ``input`` is the folder of the feeds and ``feeds`` their file patterns
        by entity; ``bronze``, ``silver`` and ``gold`` each have a ``folder``
        and may have ``tables``, the table names by entity. ``format`` is the
        storage format. Unknown settings are refused, so that a misspelt one
        does not go unnoticed, as are two tables of one name in one folder.
        """
        known = {"input", "feeds", "format", *LAYERS}
        layers = {layer: dict(settings[layer]) for layer in LAYERS}
        unknown = sorted(set(settings) - known) + sorted(
            f"{layer}.{k}" for layer, given in layers.items() for k in given if k not in ("folder", "tables"))
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        feeds = {**DEFAULT_FEEDS, **settings.get("feeds", {})}
        layout = cls(settings["input"], *(given["folder"] for given in layers.values()), feeds=feeds,
                     fmt=settings.get("format", "parquet"),
                     names={layer: dict(given.get("tables", {})) for layer, given in layers.items()})
        paths = [layout.path(layer, entity) for layer, entity in layout.entities()]
        if len(set(paths)) < len(paths):
            raise ValueError("two tables have the same name and folder")
        return layout

    @classmethod
    def under(cls, root: str, input_dir: str, **kwargs) -> "Layout":
        root = root.rstrip("/")
        return cls(input_dir, f"{root}/bronze", f"{root}/silver", f"{root}/gold", **kwargs)

    def entities(self) -> list[tuple[str, str]]:
        """(layer, entity) of every table that a full refresh writes, in order."""
        return [*(("bronze", e) for e in self.feeds), *(("silver", e) for e in SILVER_TABLES),
                *(("gold", e) for e in GOLD_TABLES)]

    def table_name(self, layer: str, entity: str) -> str:
        return self.names.get(layer, {}).get(entity, f"{layer}_{entity}")

    def path(self, layer: str, entity: str) -> str:
        folder = {"bronze": self.bronze_dir, "silver": self.silver_dir, "gold": self.gold_dir}[layer]
        return f"{folder.rstrip('/')}/{self.table_name(layer, entity)}"

    def bronze(self, entity: str) -> str:
        return self.path("bronze", entity)

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    @property
    def changes(self) -> str:
        """Where runs that change several tables keep their new contents until all are in place."""
        return f"{self.silver_dir.rstrip('/')}/changes"


def write_layer_table(df, layout: Layout, layer: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` of ``layer`` (bronze, silver or gold); returns its path."""
    from strata.sources.tables import write_table
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return write_table(df, layout.path(layer, name), mode=mode, fmt=layout.fmt)
