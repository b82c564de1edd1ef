"""Lists and line numbers stay in line order across files and position blocks."""

from __future__ import annotations

import datetime as dt

from visitpay import schema as S
from visitpay.operators import lines, summary
from visitpay.operators.lines import POSITION_BLOCK

T0 = dt.datetime(2024, 1, 1)


def test_order_across_blocks_and_files(spark):
    b = POSITION_BLOCK
    # Invented lines of one doctor and one summary group, spread over blocks.
    positions = [("f2.xlsx", 3), ("f1.xlsx", 2 * b + 7), ("f1.xlsx", 5), ("f1.xlsx", b - 1),
                 ("f1.xlsx", b), ("f2.xlsx", 3 * b), ("f1.xlsx", 2 * b + 1)]
    rows = [(f, r, "Ana", "Sul", "E1", "Consulta", "2024-01-10", f"P{i}", f"V{i}", "10.00",
             "NAO", "SIM", T0) for i, (f, r) in enumerate(positions)]
    # A second version of one position, loaded later: it sorts right after the first.
    rows.append(("f1.xlsx", 5, "Ana", "Sul", "E1", "Consulta", "2024-01-10", "Px", "Vx",
                 "10.00", "NAO", "SIM", T0 + dt.timedelta(days=1)))
    raw = spark.createDataFrame(rows, S.RAW_VISIT_SCHEMA).repartition(5)
    payable = lines.filter_payable(lines.type_visit_lines(raw))
    expected = sorted(rows, key=lambda r: (r[0], r[1], r[12]))
    (row,) = summary.payment_summary(payable).collect()
    assert row.visits == ", ".join(r[8] for r in expected)
    assert row.participants == ", ".join(r[7] for r in expected)
    assert row.quantity == len(rows)
    detail = summary.payable_detail_lines(payable).orderBy("line_no").collect()
    assert [(d.src_file, d.src_row) for d in detail] == [(r[0], r[1]) for r in expected]
    assert [d.line_no for d in detail] == list(range(1, len(rows) + 1))
