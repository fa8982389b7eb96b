"""Star join of the order fact to its dimensions.

Each dimension is a left equi-join on the fact's foreign key, so every order
row survives, with NULL attributes when its key is NULL or unmatched. No join
strategy is forced: Spark broadcasts a dimension only when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
sides; adaptive execution re-plans from runtime sizes and splits a fact
partition that a hot key (such as a guest account) makes too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import qcol
from strata.sources.feeds import LINEAGE_COLUMNS


@dataclass(frozen=True)
class Dimension:
    """A dimension table and how the fact reaches it.

    ``entity`` prefixes attribute names that occur in more than one input;
    ``attributes=None`` takes every column but the key and lineage columns.
    """

    entity: str
    frame: DataFrame
    key: str
    foreign_key: str
    attributes: tuple[str, ...] | None = None

    def columns(self) -> list[str]:
        if self.attributes is not None:
            return [a for a in self.attributes if a in self.frame.columns]
        return [c for c in self.frame.columns if c != self.key and c not in LINEAGE_COLUMNS]


# Attributes the retail star carries from each dimension.
CUSTOMER_ATTRIBUTES = ("name", "email", "country", "segment")
PRODUCT_ATTRIBUTES = ("name", "brand", "category", "list_price")
REGION_ATTRIBUTES = ("region_name",)


def _output_names(fact: DataFrame, dims: list[Dimension]) -> dict[tuple[str, str], str]:
    names = {}
    taken = set(fact.columns)
    for dim in dims:
        others = set()
        for other in dims:
            if other is not dim:
                others.update(other.columns())
        for attr in dim.columns():
            out = f"{dim.entity}_{attr}" if (attr in fact.columns or attr in others) else attr
            if out in taken:
                raise ValueError(f"column {out} of {dim.entity} collides with another input")
            taken.add(out)
            names[(dim.entity, attr)] = out
    return names


def star_join(fact: DataFrame, dims: list[Dimension]) -> DataFrame:
    """Left-join the fact to every dimension whose foreign key it has.

    Fact columns keep their names and values (a shared key appears once,
    with the fact's value); dimension attributes follow, prefixed by entity
    when their name occurs in two inputs. NULL never matches NULL.
    """
    names = _output_names(fact, dims)
    out = fact
    for i, dim in enumerate(dims):
        if dim.foreign_key not in fact.columns:
            continue
        tmp_key = f"__dim{i}_key"
        side = dim.frame.select(qcol(dim.key).alias(tmp_key),
                                *[qcol(a).alias(names[(dim.entity, a)]) for a in dim.columns()])
        out = out.join(side, qcol(dim.foreign_key) == F.col(tmp_key), "left").drop(tmp_key)
    return out


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame,
                  customer_id_col: str = "customer_id", product_id_col: str = "product_id",
                  region_id_col: str = "region_id") -> DataFrame:
    """Each silver order with its customer, product and region attributes.

    The ``*_col`` arguments name the order-side foreign keys; a dimension is
    joined only when the orders carry its key, and with none the orders come
    back unchanged.
    """
    dims = [
        Dimension("customer", customers, "customer_id", customer_id_col, CUSTOMER_ATTRIBUTES),
        Dimension("product", products, "product_id", product_id_col, PRODUCT_ATTRIBUTES),
        Dimension("region", regions, "region_id", region_id_col, REGION_ATTRIBUTES),
    ]
    return star_join(orders, dims)
