"""From one payout to the next, on the hand-checked rows: marks, changes, registry, storage."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pytest

from visitpay import schema as S
from visitpay.plans import jobs, payout

import golden


@pytest.fixture()
def tables(spark, scratch):
    folder = golden.write_tables(spark, scratch)

    def changes(rows=()):
        spark.createDataFrame(list(rows), S.FLAG_UPDATE_SCHEMA).write.mode("overwrite").parquet(
            f"{folder}/visit_flag_updates.parquet")
        return folder

    changes()
    return changes


def _amounts(rows) -> dict:
    return {r.doctor: r.amount_due for r in rows.collect() if r.doctor}


def test_marked_lines_are_not_paid_again(spark, tables):
    folder = tables()
    assert sum(_amounts(payout.payout_run(spark, folder)).values()) == Decimal("967.25")
    jobs.mark_paid_lines_sent(spark, folder, out_dir=folder + "/marked")
    again = _amounts(payout.payout_run(spark, folder, visits=folder + "/marked/visits"))
    assert set(again.values()) == {Decimal("0.00")}


def test_amounts_as_of_a_moment_between_two_changes(spark, tables):
    first, second = dt.datetime(2023, 4, 12), dt.datetime(2023, 4, 14)
    # Made-up changes: Bruno Lima's line 7 is confirmed, and two days later it is not.
    folder = tables([(1, "golden.xlsx", 7, "Confirmado", "SIM", first, "portal"),
                     (2, "golden.xlsx", 7, "Confirmado", "NAO", second, "portal")])
    due = lambda at: _amounts(jobs.payable_as_of(spark, folder, at)).get("Bruno Lima")
    assert due(dt.datetime(2023, 4, 11)) == Decimal("200.00")
    assert due(dt.datetime(2023, 4, 13)) == Decimal("400.00")
    assert due(dt.datetime(2023, 4, 15)) == due(None) == Decimal("200.00")
    assert due(dt.datetime(2023, 4, 1)) is None  # before the lines were loaded


def test_unpaid_by_service_month(spark, tables):
    found = {tuple(r) for r in jobs.unpaid_by_service_month(spark, tables()).collect()}
    assert found == {("2023-03", 6, 3, Decimal("816.75")), ("2023-04", 1, 1, Decimal("150.50"))}


def test_strict_payout_names_every_conflict(spark, tables, scratch):
    folder = tables()
    # Invented registry entries: sixty names with two tax ids each.
    rows = [(f"Nome {i:02d}", f"{i:010d}{k}", "Clinica", None) for i in range(60) for k in (1, 2)]
    spark.createDataFrame(rows, S.REGISTRY_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/doctor_registry.parquet")
    with pytest.raises(ValueError) as error:
        payout.registered_payout_run(spark, folder, out_dir=scratch + "/out")
    assert all(f"Nome {i:02d}" in str(error.value) for i in range(60))
    assert not os.path.exists(scratch + "/out/archives")


def test_names_and_folders_with_any_character(spark, scratch):
    names = ["Zoë d'Ávila 100%", "A b#c?d", "Pão & Cia %20"]
    rows = [("f.xlsx", i, n, *golden.LINES[0][2:], golden.LOADED) for i, n in enumerate(names)]
    spark.createDataFrame(rows, S.RAW_VISIT_SCHEMA).write.parquet(f"{scratch}/trial_visits.parquet")
    out = f"{scratch}/saída 1"
    assert payout.payout_run(spark, scratch, out_dir="file://" + out).count() == 4
    with zipfile.ZipFile(f"{out}/archives/{S.ARCHIVE_NAME}") as archive:
        assert archive.testzip() is None and len(archive.namelist()) == 4
