"""Checks and breakdowns that keep a payout honest.

Each function takes typed (or raw) lines and returns a small report; all of
them are single-pass aggregations with map-side partial aggregation, so a doctor
or file holding a large share of the lines does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.functions.text import sorted_distinct_concat
from visitpay.operators.lines import is_payable, is_unsent, keys_complete


def _zero() -> F.Column:
    return F.lit(0).cast(S.AMOUNT_TYPE)


def _amount(expr) -> F.Column:
    return F.coalesce(F.sum(expr), _zero()).cast(S.AMOUNT_TYPE)


def flag_value_audit(raw_distinct: DataFrame) -> DataFrame:
    """Every distinct text of the two flags, how often it occurs, and if it passes."""
    stacked = raw_distinct.select(F.explode(F.array(
        F.struct(F.lit("sent").alias("flag"), F.col("sent").alias("value")),
        F.struct(F.lit("confirmed").alias("flag"), F.col("confirmed").alias("value")),
    )).alias("f")).select("f.flag", "f.value")
    accepted = F.coalesce(
        ((F.col("flag") == "sent") & (F.col("value") == S.NOT_SENT))
        | ((F.col("flag") == "confirmed") & (F.col("value") == S.CONFIRMED)),
        F.lit(False))
    return (stacked.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("accepted", accepted))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Positions delivered more than once: copies and distinct versions."""
    versions = raw.groupBy(*S.RAW_VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy("src_file", "src_row")
            .agg(F.sum("_c").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def possible_double_billing(paid: DataFrame) -> DataFrame:
    """One participant's visit paid on several lines."""
    keys = ["doctor", "study", "participant_id", "visit_desc", "performed_on"]
    present = paid.where(F.col("participant_id").isNotNull()
                         & F.col("visit_desc").isNotNull()
                         & F.col("performed_on").isNotNull())
    return (present.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("src_file").alias("files"),
                 F.sum("fee").cast(S.AMOUNT_TYPE).alias("amount"))
            .where(F.col("lines") >= 2))


def late_lines(payable: DataFrame, lag_days: int = 60) -> DataFrame:
    """Payable lines loaded more than ``lag_days`` days after the visit began."""
    start = F.col("performed_on").cast("timestamp_ntz")
    limit = start + F.make_dt_interval(days=F.lit(int(lag_days)))
    return (payable.where(F.col("doctor").isNotNull() & F.col("performed_on").isNotNull()
                          & (F.col("loaded_at") > limit))
            .select("src_file", "src_row", "doctor", "performed_on", "loaded_at",
                    F.datediff(F.to_date("loaded_at"), F.col("performed_on"))
                    .cast("int").alias("lag_days_actual")))


def rejects_by_reason(rejected: DataFrame) -> DataFrame:
    """Rejected lines and their known fees per reason and doctor."""
    return (rejected.groupBy("reason", "doctor")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("fee").cast(S.AMOUNT_TYPE).alias("fee_known")))


def workbook_line_totals(typed: DataFrame) -> DataFrame:
    """Per source workbook: lines received, payable, paid and rejected."""
    payable = is_payable()
    paid = payable & keys_complete()
    return (typed.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(payable, 1)).alias("payable_lines"),
                 F.count(F.when(paid, 1)).alias("paid_lines"),
                 F.count(F.when(payable & ~keys_complete(), 1)).alias("rejected_lines"),
                 _amount(F.when(paid, F.col("fee"))).alias("paid_amount"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def doctor_status_totals(typed: DataFrame) -> DataFrame:
    """Per doctor: lines and money sent, payable now, awaiting confirmation, other."""
    sent_ok = F.coalesce(F.col("sent") == F.lit(S.SENT), F.lit(False))
    unsent = is_unsent()
    confirmed = F.coalesce(F.col("confirmed") == F.lit(S.CONFIRMED), F.lit(False))
    status = (F.when(sent_ok, "sent").when(unsent & confirmed, "payable")
              .when(unsent, "awaiting").otherwise("unknown"))
    lines = typed.where(F.col("doctor").isNotNull()).withColumn("_s", status)
    aggs = []
    for name in ("sent", "payable", "awaiting", "unknown"):
        hit = F.col("_s") == name
        aggs.append(F.count(F.when(hit, 1)).alias(f"{name}_lines"))
        aggs.append(_amount(F.when(hit, F.col("fee"))).alias(f"{name}_amount"))
    return lines.groupBy("doctor").agg(*aggs)


def unconfirmed_backlog(typed: DataFrame) -> DataFrame:
    """Unsent lines still waiting for confirmation, by doctor and month."""
    waiting = is_unsent() & ~F.coalesce(F.col("confirmed") == F.lit(S.CONFIRMED),
                                        F.lit(False))
    return (typed.where(waiting & F.col("doctor").isNotNull())
            .groupBy("doctor", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _amount(F.col("fee")).alias("amount"),
                 F.min("performed_on").alias("oldest")))


def participant_paid_visits(paid: DataFrame) -> DataFrame:
    """Paid visits, doctors and money per study participant."""
    return (paid.where(F.col("participant_id").isNotNull())
            .groupBy("study", "participant_id")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.countDistinct("doctor").alias("doctors"),
                 F.sum("fee").cast(S.AMOUNT_TYPE).alias("amount"),
                 F.min("performed_on").alias("first_visit"),
                 F.max("performed_on").alias("last_visit"),
                 sorted_distinct_concat("visit_desc").alias("labels")))


def study_totals(paid: DataFrame) -> DataFrame:
    """Money, visits, doctors and participants per study, for sponsor billing."""
    return (paid.groupBy("study")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.countDistinct("doctor").alias("doctors"),
                 F.countDistinct("participant_id").alias("participants"),
                 F.sum("fee").cast(S.AMOUNT_TYPE).alias("amount"),
                 F.min("month").alias("first_month"),
                 F.max("month").alias("last_month")))


def approx_participants_per_study(raw_distinct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants per study and site."""
    return (raw_distinct.where(F.col("study").isNotNull() & F.col("participant_id").isNotNull())
            .groupBy("study", "site")
            .agg(F.approx_count_distinct("participant_id", rsd).cast("double")
                 .alias("participants_estimate"),
                 F.count(F.lit(1)).alias("lines")))


def approx_fee_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fee quantiles (50, 90, 99 %) per study and visit type."""
    q = F.percentile_approx(F.col("fee").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (typed.where(F.col("study").isNotNull() & F.col("visit_type").isNotNull()
                        & F.col("fee").isNotNull())
            .groupBy("study", "visit_type")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("lines"),
                 F.max("fee").alias("max_fee"))
            .select("study", "visit_type", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
                    "lines", "max_fee"))


def summary_reconciliation(payable: DataFrame, summary: DataFrame,
                           totals: DataFrame) -> DataFrame:
    """Per doctor: detail lines = summarised + rejected, and the totals agree."""
    per_line = (payable.where(F.col("doctor").isNotNull()).groupBy("doctor")
                .agg(F.count(F.lit(1)).alias("detail_lines"),
                     F.count(F.when(~keys_complete(), 1)).alias("rejected_lines")))
    per_summary = (summary.groupBy("doctor")
                   .agg(F.sum("quantity").cast("long").alias("summarised_lines"),
                        F.sum("total").cast(S.AMOUNT_TYPE).alias("summary_total"),
                        F.min((F.col("total") == F.col("fee") * F.col("quantity")).cast("int"))
                        .alias("_exact")))
    joined = (totals.select("doctor", "amount_due")
              .join(per_line, "doctor", "left").join(per_summary, "doctor", "left"))
    detail = F.coalesce(F.col("detail_lines"), F.lit(0)).cast("long")
    summarised = F.coalesce(F.col("summarised_lines"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("summary_total"), _zero()).cast(S.AMOUNT_TYPE)
    balanced = ((detail == summarised + rejected) & (total == F.col("amount_due"))
                & (F.coalesce(F.col("_exact"), F.lit(1)) == 1))
    return joined.select("doctor", detail.alias("detail_lines"),
                         summarised.alias("summarised_lines"),
                         rejected.alias("rejected_lines"), total.alias("summary_total"),
                         "amount_due", balanced.alias("balanced"))
