"""Every report over one set of made-up lines, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pytest

from visitpay import schema as S
from visitpay.plans import jobs, payout
from visitpay.sinks import files

import golden

JUNE, JUNE_2 = dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 2)
# Invented lines of a second workbook: a visit billed again and delivered twice, one position
# with two versions, and a line without a doctor and a readable fee.
LATE = [
    (0, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-01", "P-01", "V1", "150.50", "NAO", "SIM", JUNE),
    (0, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-01", "P-01", "V1", "150.50", "NAO", "SIM", JUNE),
    (1, "ANA SOUZA", "Sul", "EST-1", "Consulta", "2023-04-02", "P-11", "V1", "100.00", "NAO", "SIM", JUNE),
    (1, "ANA SOUZA", "Sul", "EST-1", "Consulta", "2023-04-02", "P-11", "V1", "100.00", "SIM ", "SIM", JUNE_2),
    (2, None, "Sul", "EST-1", "Consulta", "2023-03-31", "P-12", "V1", "R$ 5", "NAO", "SIM", JUNE),
]
# Invented registry rows: one repeated, one in conflict, one without a name, one name variant.
REGISTRY = [
    *golden.REGISTRY, golden.REGISTRY[1], ("Davi Melo", "00000000009", "Clinica D", "00000000000003"),
    (None, "00000000005", None, None), ("celia  rocha", None, "Clinica C", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    rows = golden.raw_lines(spark).unionByName(
        spark.createDataFrame([("late.xlsx", *row) for row in LATE], S.RAW_VISIT_SCHEMA))
    rows.write.parquet(f"{path}/trial_visits.parquet")
    spark.createDataFrame(REGISTRY, S.REGISTRY_SCHEMA).write.parquet(f"{path}/doctor_registry.parquet")
    return path


def money(text: str) -> Decimal:
    return Decimal(text)


def day(month: int, number: int) -> dt.date:
    return dt.date(2023, month, number)


MARCH, APRIL = "2023-03", "2023-04"
ANA, ANA_UPPER, BRUNO, CELIA, DAVI = "Ana Souza", "ANA SOUZA", "Bruno Lima", "Célia Rocha", "Davi Melo"
APRIL_SUMMARY = {
    (ANA_UPPER, "Sul", "EST-1", APRIL, "Consulta", money("100"), 1, money("100"), "V1", "P-11", 1),
    (ANA, "Sul", "EST-1", APRIL, "Consulta", money("150.5"), 1, money("150.5"), "V2", "P-01", 2)}

EXPECTED = {
    jobs.month_payment_summary: APRIL_SUMMARY,  # the latest month paid
    jobs.distinct_doctors: {(BRUNO, 1), (ANA, 2), (CELIA, 3), (DAVI, 4), (ANA_UPPER, 5)},
    jobs.doctor_month_totals: {
        (ANA, MARCH, 5, money("692"), 2), (ANA, APRIL, 1, money("150.5"), 1),
        (ANA_UPPER, APRIL, 1, money("100"), 1), (BRUNO, MARCH, 1, money("200"), 1),
        (CELIA, MARCH, 1, money("75.25"), 1)},
    jobs.fee_variants: {(ANA, "Sul", "EST-1", MARCH, "Consulta", 2, money("90"), money("150.5"), 5)},
    jobs.site_month_totals: {("Sul", MARCH, 6, 2, money("767.25")), ("Sul", APRIL, 2, 2, money("250.5")),
                             ("Norte", MARCH, 1, 1, money("200"))},
    jobs.study_visit_type_totals: {("EST-1", "Consulta", 8, money("1142.5"), 4, money("142.81")),
                                   ("EST-2", "Retorno", 1, money("75.25"), 1, money("75.25"))},
    jobs.summary_reconciliation: {
        (ANA, 6, 6, 0, money("842.5"), money("842.5"), True), (BRUNO, 2, 1, 1, money("200"), money("200"), True),
        (CELIA, 1, 1, 0, money("75.25"), money("75.25"), True), (DAVI, 1, 0, 1, money("0"), money("0"), True),
        (ANA_UPPER, 1, 1, 0, money("100"), money("100"), True)},
    jobs.flag_value_audit: {
        ("sent", "NAO", 13, True), ("sent", "SIM", 1, False), ("sent", "NÃO", 1, False),
        ("sent", "SIM ", 1, False), ("confirmed", "SIM", 15, True), ("confirmed", "NAO", 1, False)},
    jobs.duplicate_deliveries: {("late.xlsx", 0, 2, 1), ("late.xlsx", 1, 2, 2)},
    jobs.possible_double_billing: {(ANA, "EST-1", "P-01", "V1", day(3, 1), 2, 2, money("301"))},
    # The line of 2 April was loaded exactly 60 days later and is not late.
    jobs.late_lines: {("late.xlsx", 0, ANA, day(3, 1), JUNE, 92)},
    jobs.rejects_by_reason: {("site", BRUNO, 1, money("80")), ("month", DAVI, 1, money("60")),
                             ("doctor", None, 1, None)},
    jobs.workbook_line_totals: {
        ("golden.xlsx", 12, 9, 7, 2, money("967.25"), golden.LOADED, golden.LOADED),
        ("late.xlsx", 4, 3, 2, 1, money("250.5"), JUNE, JUNE_2)},
    jobs.doctor_status_totals: {
        (ANA, 1, money("150.5"), 6, money("842.5"), 0, money("0"), 0, money("0")),
        (BRUNO, 0, money("0"), 2, money("280"), 1, money("200"), 1, money("200")),
        (CELIA, 0, money("0"), 1, money("75.25"), 0, money("0"), 0, money("0")),
        (DAVI, 0, money("0"), 1, money("60"), 0, money("0"), 0, money("0")),
        (ANA_UPPER, 0, money("0"), 1, money("100"), 0, money("0"), 1, money("100"))},
    jobs.unconfirmed_backlog: {(BRUNO, MARCH, 1, money("200"), day(3, 21))},
    jobs.participant_paid_visits: {
        ("EST-1", "P-01", 4, 1, money("602"), day(3, 1), day(4, 1), "V1, V2"),
        ("EST-1", "P-02", 1, 1, money("200"), day(3, 20), day(3, 20), "V2"),
        ("EST-1", "P-03", 1, 1, money("90"), day(3, 16), day(3, 16), "V1"),
        ("EST-1", "P-09", 1, 1, money("150.5"), day(3, 31), day(3, 31), "V3"),
        ("EST-1", "P-11", 1, 1, money("100"), day(4, 2), day(4, 2), "V1"),
        ("EST-2", "P-08", 1, 1, money("75.25"), day(3, 5), day(3, 5), "V1")},
    jobs.study_totals: {("EST-1", 8, 3, 5, money("1142.5"), MARCH, APRIL),
                        ("EST-2", 1, 1, 1, money("75.25"), MARCH, MARCH)},
    jobs.project_doctor_identity: {
        *((*row, 1) for row in golden.REGISTRY if row[0] != DAVI),
        (DAVI, "00000000003", "Clinica D", "00000000000003", 2),
        (DAVI, "00000000009", "Clinica D", "00000000000003", 2), ("celia  rocha", None, "Clinica C", None, 1)},
    jobs.registry_conflicts: {(DAVI, 2, "00000000003, 00000000009")},
    jobs.unregistered_payees: {(CELIA, money("75.25"), 1, 3), (ANA_UPPER, money("100"), 1, 5)},
    jobs.doctor_payment_identity: {
        (BRUNO, money("200"), 1, *golden.REGISTRY[1][1:], "registered"),
        (ANA, money("842.5"), 2, *golden.REGISTRY[0][1:], "registered"),
        (CELIA, money("75.25"), 3, None, None, None, "unregistered"),
        (DAVI, money("0"), 4, None, None, None, "conflict"),
        (ANA_UPPER, money("100"), 5, None, None, None, "unregistered")},
    jobs.name_variant_groups: {
        (ANA, "ana souza", 2, True, money("842.5")), (ANA_UPPER, "ana souza", 2, False, money("100")),
        (CELIA, "celia rocha", 2, False, money("75.25")), ("celia  rocha", "celia rocha", 2, True, None)},
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, folder, report):
    rows = [tuple(r) for r in report(spark, folder).collect()]
    assert set(rows) == EXPECTED[report] and len(rows) == len(set(rows))


def test_payment_lines_and_paid_lines(spark, folder):
    lines = {(r.src_file, r.src_row): tuple(r)[2:] for r in jobs.project_payment_lines(spark, folder).collect()}
    paid = {(r.src_file, r.src_row) for r in jobs.paid_lines(spark, folder).collect()}
    assert paid == {("golden.xlsx", n) for n in (0, 1, 2, 3, 4, 5, 10)} | {("late.xlsx", 0), ("late.xlsx", 1)}
    assert lines.keys() - paid == {("golden.xlsx", 9), ("golden.xlsx", 11), ("late.xlsx", 2)}
    assert lines["golden.xlsx", 9] == (BRUNO, None, "EST-2", "Retorno", MARCH, "P-07", "V4", money("80"))


def test_month_and_top_parameters(spark, folder):
    assert {tuple(r) for r in jobs.month_payment_summary(spark, folder, APRIL).collect()} == APRIL_SUMMARY
    assert jobs.month_payment_summary(spark, folder, "2022-01").count() == 0
    top = [tuple(r) for r in jobs.top_doctors_by_amount(spark, folder, k=2).orderBy("rank").collect()]
    assert [r[:3] for r in top] == [(1, ANA, money("842.5")), (2, BRUNO, money("200"))]
    assert [r[3] for r in top] == pytest.approx([842.5 / 1217.75, 200 / 1217.75])


def test_reissued_statement_is_written_alone(spark, folder, scratch):
    rows = payout.reissue_doctor_statement(spark, folder, BRUNO, "2023-06-10", scratch).orderBy("row_in_doctor")
    assert [tuple(r) for r in rows.collect()] == [
        (BRUNO, 1, False, "Norte", "EST-1", MARCH, "Consulta", money("200"), 1, money("200"), "V2", "P-02", None),
        (BRUNO, 2, True, None, None, None, None, None, None, money("200"), None, None, "Total a pagar:")]
    written = [f for _, _, files in os.walk(f"{scratch}/statements") for f in files if f.endswith(".xlsx")]
    assert written == ["Honorario_medico_Bruno Lima_2023-06-10.xlsx"]
    assert payout.reissue_doctor_statement(spark, folder, "Bruno").count() == 0


def test_bundle_totals_cover_every_bundle(spark, folder):
    rows = payout.bundle_totals(spark, folder, n_bundles=7).collect()
    assert sorted(r.bundle_id for r in rows) == list(range(7))
    assert all(r.members == r.statements + 1 for r in rows)
    assert sum(r.statements for r in rows) == 5 and sum(r.amount_total for r in rows) == money("1217.75")


def test_file_bytes_are_those_of_the_latest_run(spark, folder, scratch):
    payout.archive_file_bytes(spark, folder, "2023-06-10", out_dir=scratch)
    rows = payout.archive_file_bytes(spark, folder, "2023-06-11", out_dir=scratch).collect()
    assert sorted(r.kind for r in rows) == ["archive"] + ["statement"] * 5
    assert all(r["name"].endswith("_2023-06-11.xlsx") for r in rows if r.kind == "statement")
    for r in rows:
        with open(r.path.removeprefix("file:"), "rb") as file:
            data = file.read()
        assert r.bytes == len(data) and hashlib.sha256(r.content).digest() == hashlib.sha256(data).digest()


def test_large_files_are_listed_in_pieces(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(files, "PIECE_BYTES", 1000)
    rows = payout.archive_file_bytes(spark, folder, "2023-06-10", out_dir=scratch).collect()
    assert max(len(r.content) for r in rows) == 1000
    for path in {r.path for r in rows}:
        pieces = sorted((r for r in rows if r.path == path), key=lambda r: r.start)
        with open(path.removeprefix("file:"), "rb") as file:
            assert b"".join(r.content for r in pieces) == file.read()
        assert [r.start for r in pieces] == list(range(0, pieces[0].bytes, 1000))
