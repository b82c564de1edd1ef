"""Misspelled payees and changed tax identities, against brute-force versions on made-up names."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from visitpay import schema as S
from visitpay.functions.text import fold_text
from visitpay.operators import registry


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def names():
    pick = random.Random(4)
    known = ["Ana Souza", "Célia Rocha", "Bruno Lima", "ANA  SOUSA", "Strauß", "", " ", "É", "Zoë", None, "Ana Souza"]
    def typo(name):
        at = pick.randrange(len(name) + 1)
        return name[:at] + pick.choice(["", "x", "ß", "é", " "]) + name[at + pick.randrange(2):]
    payees = ["Ana Souza ", "celia rocha", "ab", "abc", "", "Quite Different"]
    for name in known:
        for times in range(1, 5):
            for _ in range(3 if name else 0):
                made = name
                for _ in range(times):
                    made = typo(made)
                payees.append(made)
    return sorted(set(payees)), known


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_misspelled_payees_equal_brute_force(spark, names, most):
    payees, known = names
    due = spark.createDataFrame([(p, Decimal(i)) for i, p in enumerate(payees)], "doctor string, amount_due decimal(28,2)")
    reg = spark.createDataFrame([(k, None, None, None) for k in known], S.REGISTRY_SCHEMA)
    found = registry.payee_registry_matches(due, reg, most)
    expected = sorted((p, k, n, Decimal(i)) for i, p in enumerate(payees) for k in {*known} - {None}
                      if (n := edits(fold_text(p), fold_text(k))) <= most)
    assert sorted(map(tuple, found.collect())) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_changed_identities(spark):
    first, second, third = (dt.datetime(2023, m, 1) for m in (1, 4, 7))
    rows = [  # made-up registry loads
        (first, "Ana", "1.1-1", "A", "22"), (second, "Ana", "111", "A", "2/2"), (second, "Ana", "111", "A", "22"),
        (first, "Bia", "5", "B", "6"), (second, "Bia", "5", "B2", "6"),
        (first, "Caio", "7", "C", None), (first, "Caio", "8", "C", None), (second, "Caio", "8", "C", "-"),
        (first, "Gone", "9", "G", "9"), (second, "New", "9", "N", "9"), (first, None, "1", "x", "1"),
        (second, None, "2", "x", "1"), (third, "Bia", "0", "Z", "0")]
    loads = spark.createDataFrame(rows, S.REGISTRY_LOAD_SCHEMA)
    totals = spark.createDataFrame([("Bia", Decimal("5.50"))], "doctor string, amount_due decimal(28,2)")
    changes = lambda a, b: {tuple(r) for r in registry.registry_changes(loads, totals, a, b).collect()}
    bia = Decimal("5.50")
    assert changes(first, second) == {("Bia", "old", "5", "B", "6", bia), ("Bia", "new", "5", "B2", "6", bia),
                                      ("Caio", "old", "7", "C", None, None)}
    swap = {"old": "new", "new": "old"}
    assert changes(second, first) == {(r[0], swap[r[1]], *r[2:]) for r in changes(first, second)}
    assert changes(None, first) == set()
