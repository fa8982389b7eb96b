"""The filter audit against every order of the filters, applied one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from strata.llm.filter_audit import STEP_COLUMNS, audit_filters, failed_filters, potentials

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, quality int, failed string"


def expected(docs, labels):
    """One entry per part, order and step, found by removing documents filter by filter."""
    seen, rows = set(), []
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    for i, text, lang, *_ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": text in seen}.items() if failed}
        seen.add(text)
        rows.append((lang or "", fails, i in good, i in toxic))
    out = {}
    for part in {r[0] for r in rows}:
        everything, removed = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = everything
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                failing = sum(name in r[1] for r in everything)
                removed[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(r[1] == {name} for r in everything),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed[order[step - 1]])
    return out


def audited(spark, docs, labels):
    docs = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = audit_filters(failed_filters(docs, labels), list("ABCDE")).collect()
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in STEP_COLUMNS] for r in rows}


def test_audit_equals_filters_applied_in_every_order(spark):
    words = [f"w{i}" for i in range(130)]
    clean, shouting = " ".join(words), " ".join(w.upper() + "AB" for w in words)
    texts = [clean, clean, None, "", "short", "same same", shouting, clean + " #", " ".join(words[:50] * 3),
             " ".join(words), "A\tB\nC & D", shouting + "*", clean, "x " * 60_000, "x " * 60_000]
    docs = [(i, t, lang, 0, "x") for i, (t, lang) in enumerate(zip(texts, ["en", "de", None, "", "en"] * 3))]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 12)] + [(99, 1, 1)]
    assert audited(spark, docs, labels) == expected(docs, labels)


def test_repeated_rows_and_labels_count_once(spark):
    docs = [(1, "same", "en", 0, "")] * 3 + [(None, "same", "en", 0, "")]
    result = audited(spark, docs, [(1, 1, 1), (1, 1, 1), (1, 0, None)])
    assert result["en", "EABCD", 1] == [1, 3, 0, 0, 2, 2, 3 * 60]  # E shares its rows with A only
    assert audited(spark, [], []) == {}


def test_potential_gives_the_mean_marginal_contribution():
    worth = np.random.default_rng(3).integers(0, 50, 32)
    worth[0] = 0
    found = potentials(worth)
    for player in range(5):
        marginal = sum(worth[sum(1 << p for p in order[:order.index(player) + 1])]
                       - worth[sum(1 << p for p in order[:order.index(player)])] for order in permutations(range(5)))
        assert found[31] - found[31 ^ 1 << player] == marginal
