"""The hand-checked payout: filters, summary, totals, order and text."""

from __future__ import annotations

from decimal import Decimal

from visitpay.operators import lines, registry, summary
from visitpay.plans import payout

import golden


def _payable(spark):
    return lines.filter_payable(lines.type_visit_lines(golden.raw_lines(spark)))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_filters_and_rejects(spark):
    typed = lines.type_visit_lines(golden.raw_lines(spark))
    assert sorted(r.src_row for r in lines.filter_payable(typed).collect()) == \
        [0, 1, 2, 3, 4, 5, 9, 10, 11]
    assert sorted(r.src_row for r in lines.filter_unsent(typed).collect()) == \
        [0, 1, 2, 3, 4, 5, 7, 9, 10, 11]
    rejects = lines.visit_rejects(lines.filter_payable(typed))
    assert _rows(rejects, "src_row", "reason") == [(9, "site"), (11, "month")]


def test_registry_join(spark):
    joined = registry.join_doctor_registry(_payable(spark), golden.registry(spark))
    assert sorted(r.src_row for r in joined.collect()) == [0, 1, 2, 3, 4, 5, 9, 11]


def test_payment_summary(spark):
    rows = summary.payment_summary(_payable(spark)).orderBy("seq").collect()
    got = [(r.doctor, r.site, r.study, r.month, r.visit_type, str(r.fee), r.quantity,
            str(r.total), r.visits, r.participants, r.seq) for r in rows]
    assert got == [
        ("Ana Souza", "Sul", "EST-1", "2023-03", "Consulta", "90.00", 1, "90.00", "V1", "P-03", 1),
        ("Ana Souza", "Sul", "EST-1", "2023-03", "Consulta", "150.50", 3, "451.50",
         "V3, V1, V1", "P-09, P-01, P-01", 2),
        ("Ana Souza", "Sul", "EST-1", "2023-04", "Consulta", "150.50", 1, "150.50", "V2", "P-01", 3),
        ("Bruno Lima", "Norte", "EST-1", "2023-03", "Consulta", "200.00", 1, "200.00", "V2",
         "P-02", 4),
        ("Célia Rocha", "Sul", "EST-2", "2023-03", "Retorno", "75.25", 1, "75.25", "V1", "P-08", 5),
    ]


def test_doctor_totals_in_statement_order(spark):
    rows = summary.doctor_totals(_payable(spark)).orderBy("statement_order").collect()
    assert [(r.doctor, r.amount_due) for r in rows] == [
        ("Bruno Lima", Decimal("200.00")), ("Ana Souza", Decimal("692.00")),
        ("Célia Rocha", Decimal("75.25")), ("Davi Melo", Decimal("0.00"))]


def test_summary_with_total_and_merges(spark):
    payable = _payable(spark)
    ps = summary.payment_summary(payable)
    swt = summary.summary_with_total(ps, summary.doctor_totals(payable))
    ana = swt.where("doctor = 'Ana Souza'").orderBy("row_in_doctor").collect()
    assert [r.is_total for r in ana] == [False, False, False, True]
    assert ana[-1].label == "Total a pagar:" and ana[-1].total == Decimal("692.00")
    davi = swt.where("doctor = 'Davi Melo'").collect()
    assert [(r.row_in_doctor, r.is_total, r.total) for r in davi] == [(1, True, Decimal("0.00"))]
    merges = _rows(summary.summary_merge_ranges(ps), "doctor", "column", "first_row", "last_row")
    assert merges == [("Ana Souza", "A", 2, 4), ("Ana Souza", "B", 2, 4),
                      ("Ana Souza", "C", 2, 4), ("Ana Souza", "D", 2, 3),
                      ("Ana Souza", "E", 2, 3)]


def test_statement_names(spark):
    totals = summary.doctor_totals(_payable(spark))
    names = payout.statement_names(totals, "2023-04-10").orderBy("statement_order").collect()
    assert [r.file_name for r in names] == [
        "Honorario_medico_Bruno Lima_2023-04-10.xlsx",
        "Honorario_medico_Ana Souza_2023-04-10.xlsx",
        "Honorario_medico_Célia Rocha_2023-04-10.xlsx",
        "Honorario_medico_Davi Melo_2023-04-10.xlsx"]
    assert not any(r.changed for r in names)


def test_unsafe_names_stay_distinct(spark):
    extra = [(20, "A/B", "Sul", "EST-1", "Consulta", "2023-03-01", "P", "V", "1.00", "NAO", "SIM"),
             (21, "A:B", "Sul", "EST-1", "Consulta", "2023-03-01", "P", "V", "1.00", "NAO", "SIM")]
    payable = lines.filter_payable(lines.type_visit_lines(golden.raw_lines(spark, extra)))
    names = payout.statement_names(summary.doctor_totals(payable), "2023-04-10") \
        .where("doctor in ('A/B', 'A:B')").collect()
    files = [r.file_name for r in names]
    assert len(set(files)) == 2 and all(r.changed for r in names)
    assert not any("/" in f or ":" in f for f in files)


def test_null_doctor_and_numeric_ids(spark):
    # Invented lines: a payable line without a doctor, and participant ids 101, null, 103.
    extra = [(30, None, "Sul", "EST-1", "Consulta", "2023-03-01", "P-1", "V1", "10.00", "NAO", "SIM"),
             (31, "Eva Prado", "Sul", "EST-9", "Consulta", "2023-03-01", "101", "V1", "0.10", "NAO", "SIM"),
             (32, "Eva Prado", "Sul", "EST-9", "Consulta", "2023-03-02", None, "V1", "0.10", "NAO", "SIM"),
             (33, "Eva Prado", "Sul", "EST-9", "Consulta", "2023-03-03", "103", "V1", "0.10", "NAO", "SIM")]
    payable = lines.filter_payable(lines.type_visit_lines(golden.raw_lines(spark, extra)))
    rejects = _rows(lines.visit_rejects(payable), "src_row", "reason")
    assert (30, "doctor") in rejects
    eva = summary.payment_summary(payable).where("doctor = 'Eva Prado'").collect()
    assert [(r.participants, r.total, r.quantity) for r in eva] == [
        ("101, , 103", Decimal("0.30"), 3)]
    totals = summary.doctor_totals(payable).collect()
    assert None not in [r.doctor for r in totals]
