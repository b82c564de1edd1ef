"""Approximate reports against exact answers computed on the same lines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from visitpay.operators import lines
from visitpay.plans import jobs
from visitpay.sources import tables


def test_participant_estimates_within_five_percent(spark, sf001):
    est = jobs.approx_participants_per_study(spark, sf001)
    raw = lines.distinct_lines(tables.read_visits(spark, sf001)).where(
        F.col("study").isNotNull() & F.col("participant_id").isNotNull())
    exact = raw.groupBy("study", "site").agg(F.countDistinct("participant_id").alias("n"),
                                             F.count(F.lit(1)).alias("lines_exact"))
    on = (est.study == exact.study) & est.site.eqNullSafe(exact.site)
    joined = est.join(exact, on, "full").collect()
    assert joined
    for r in joined:
        assert r.lines == r.lines_exact
        assert abs(r.participants_estimate - r.n) <= 0.05 * r.n


def test_fee_quantiles_within_five_percent(spark, sf001):
    approx = {(r.study, r.visit_type): r for r in jobs.approx_fee_quantiles(spark, sf001).collect()}
    typed = jobs.type_visit_lines(spark, sf001).where(
        F.col("study").isNotNull() & F.col("visit_type").isNotNull() & F.col("fee").isNotNull())
    groups = typed.groupBy("study", "visit_type").agg(
        F.sort_array(F.collect_list(F.col("fee").cast("double"))).alias("fees"),
        F.max("fee").alias("max_fee")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        a = approx[(g.study, g.visit_type)]
        n = len(g.fees)
        assert a.lines == n and a.max_fee == g.max_fee
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            exact = g.fees[max(math.ceil(q * n), 1) - 1]
            assert abs(got - exact) <= 0.05 * abs(exact) + 1e-9
