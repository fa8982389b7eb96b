"""Task-side summaries (run in Python workers over Arrow batches)."""

from __future__ import annotations

import sys

import pandas as pd

from strata.session import ship_by_value


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep the positive rest."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def misra_gries(column: str, k: int):
    """A mapInPandas function summarising one partition in at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the running summary,
    which is then reduced back to ``k`` counters, so memory stays bounded by
    ``k`` plus one batch. Counts under-estimate by at most n / (k + 1). One
    more row, with a NULL value, carries the partition's number of values.
    """
    def summarise(batches):
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += int(pdf[column].notna().sum())
            for item, c in pdf[column].value_counts(dropna=True).items():
                counts[item] = counts.get(item, 0) + int(c)
            counts = _reduce(counts, k)
        items = list(counts.keys()) + [None]
        yield pd.DataFrame({column: items, "count": list(counts.values()) + [rows]},
                           columns=[column, "count"]).astype({"count": "int64"})
    return summarise


ship_by_value(sys.modules[__name__])
