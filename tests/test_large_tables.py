"""What keeps memory and shuffled data in proportion when the visit table grows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from visitpay import schema as S
from visitpay.operators import lines, summary

T0 = dt.datetime(2024, 1, 1)
LINE = ("f.xlsx", 1, "Ana", "Sul", "E1", "Consulta", "2024-01-10", "P1", "V1", "10.00", "NAO", "SIM", T0)


@pytest.fixture()
def large(spark):
    """Plans as for tables that are too large to copy to every task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def visits(spark):
    other = (*LINE[:8], None, *LINE[9:])  # the same position, without a description
    return spark.createDataFrame([LINE, other, LINE, other, (*LINE[:1], 2, *LINE[2:10], "SIM", *LINE[11:])],
                                 S.RAW_VISIT_SCHEMA)


def updates(spark):
    return spark.createDataFrame([(1, "f.xlsx", 1, "Confirmado", "SIM", T0, "portal"),
                                  (2, "gone.xlsx", 1, "Confirmado", "SIM", T0, "portal")], S.FLAG_UPDATE_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_without_a_table_of_distinct_lines(large):
    found = lines.distinct_lines(visits(large))
    assert "HashAggregate" not in plan(found)
    assert sorted((r.src_row, r.visit_desc or "") for r in found.collect()) == [(1, ""), (1, "V1"), (2, "V1")]


def test_a_line_is_shuffled_once_for_both_lists(spark):
    blocks = summary.summary_blocks(lines.type_visit_lines(visits(spark)).where("src_row = 1"))
    assert "listagg" not in plan(blocks)
    assert [(r._q, r._v, r._p) for r in blocks.collect()] == [(2, ", V1", "P1, P1")]


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    raw = spark.range(40, numPartitions=2).selectExpr("'f.xlsx' src_file", "id src_row")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(lines, "LINES_PER_TASK", 2)
    assert lines.deal_by_position(raw).rdd.getNumPartitions() == 21 > usual
    assert lines.deal_by_position(raw).count() == 40


def test_lines_are_compared_with_the_one_before_once(spark):
    assert "WindowGroupLimit" not in plan(lines.distinct_lines(visits(spark)))
