"""The doctor registry: tax identities, conflicts and the registry join.

The registry is a dimension (one row per payee, not per visit), so joins
against it are left to Spark's planner: it broadcasts the registry while its
measured size stays under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitpay.functions.text import fold_name, one_edit_shorter, sorted_distinct_concat

IDENTITY = ["cpf", "company_name", "cnpj"]


def registry_identities(registry: DataFrame) -> DataFrame:
    """Distinct registry rows with a name (rows repeated in full count once)."""
    return registry.where(F.col("doctor").isNotNull()).select("doctor", *IDENTITY).distinct()


def project_doctor_identity(registry: DataFrame) -> DataFrame:
    """Distinct doctor identities, with how many identities each name has."""
    ids = registry_identities(registry)
    per_name = Window.partitionBy("doctor")
    return ids.withColumn("identities_for_name", F.count(F.lit(1)).over(per_name))


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Names mapped to two or more distinct (cpf, company_name, cnpj)."""
    return (registry_identities(registry).groupBy("doctor")
            .agg(F.count(F.lit(1)).alias("identities"),
                 sorted_distinct_concat("cpf").alias("cpfs"))
            .where(F.col("identities") >= 2))


def join_doctor_registry(payable: DataFrame, registry: DataFrame) -> DataFrame:
    """Payable lines with their doctor's registry identity (inner join on the name)."""
    ids = registry_identities(registry)
    return (payable.where(F.col("doctor").isNotNull())
            .select("src_file", "src_row", "doctor", "fee")
            .join(ids, "doctor", "inner")
            .select("src_file", "src_row", "doctor", "fee", *IDENTITY))


def registered_names(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("doctor").isNotNull()).select("doctor").distinct()


def unregistered_payees(totals: DataFrame, payable: DataFrame,
                        registry: DataFrame) -> DataFrame:
    """Doctors who would be paid but whose exact name is not in the registry."""
    lines = (payable.where(F.col("doctor").isNotNull()).groupBy("doctor")
             .agg(F.count(F.lit(1)).alias("payable_lines")))
    return (totals.join(registered_names(registry), "doctor", "left_anti")
            .join(lines, "doctor", "left")
            .select("doctor", "amount_due", "payable_lines", "statement_order"))


def doctor_payment_identity(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Amount due per doctor with the tax identity to pay it to.

    ``registered`` when the name has exactly one identity, ``unregistered``
    when it has none and ``conflict`` (identity left null) when it has several.
    """
    per_name = (registry_identities(registry).groupBy("doctor")
                .agg(F.count(F.lit(1)).alias("_ids"),
                     *[F.first(c).alias(f"_{c}") for c in IDENTITY]))
    joined = totals.join(per_name, "doctor", "left")
    single = F.col("_ids") == 1
    status = (F.when(F.col("_ids").isNull(), F.lit("unregistered"))
              .when(single, F.lit("registered")).otherwise(F.lit("conflict")))
    return joined.select("doctor", "amount_due", "statement_order",
                         *[F.when(single, F.col(f"_{c}")).alias(c) for c in IDENTITY],
                         status.alias("status"))


def name_variant_groups(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct names that fold to the same text (spacing, case, accents).

    Folding runs on the distinct names only, which is a payee-sized set.
    """
    paid_names = totals.select("doctor")
    reg_names = registered_names(registry).withColumn("in_registry", F.lit(True))
    names = (paid_names.unionByName(reg_names.select("doctor")).distinct()
             .withColumn("folded", fold_name(F.col("doctor"))))
    per_fold = Window.partitionBy("folded")
    grouped = names.withColumn("variants", F.count(F.lit(1)).over(per_fold))
    return (grouped.where(F.col("variants") >= 2)
            .join(reg_names, "doctor", "left")
            .join(totals.select("doctor", "amount_due"), "doctor", "left")
            .select("doctor", "folded", "variants",
                    F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
                    "amount_due"))


def conflicting_names(registry: DataFrame) -> DataFrame:
    """Registered names with more than one identity (stops a strict payout)."""
    return registry_conflicts(registry).select("doctor")


def reduced_identities(registry: DataFrame, *group: str) -> DataFrame:
    """Distinct identities of each name, with tax ids reduced to their digits.

    A tax id without digits is null.  ``group`` columns, such as a load time, stay.
    """
    digits = lambda c: F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit("")).alias(c)
    return (registry.where(F.col("doctor").isNotNull())
            .select(*group, "doctor", digits("cpf"), "company_name", digits("cnpj")).distinct())


def single_identities(identities: DataFrame, *group: str) -> DataFrame:
    """Per ``group``: its identity and ``status`` registered, or conflict if it has several."""
    single = F.col("_ids") == 1
    return (identities.groupBy(*group).agg(F.count(F.lit(1)).alias("_ids"),
                                           *[F.first(c).alias(f"_{c}") for c in IDENTITY])
            .select(*group, F.when(single, "registered").otherwise("conflict").alias("status"),
                    *[F.when(single, F.col(f"_{c}")).alias(c) for c in IDENTITY]))


def registry_changes(loads: DataFrame, totals: DataFrame, earlier, later) -> DataFrame:
    """Identities that only one of two registry loads gives a doctor who is in both."""
    moment = lambda m: F.lit(m).cast("timestamp_ntz") if not hasattr(m, "isNotNull") else m
    is_later = F.col("loaded_at") == moment(later)
    both = loads.where(is_later | (F.col("loaded_at") == moment(earlier))).withColumn("_later", is_later)
    ids = reduced_identities(both, "_later")
    in_loads = Window.partitionBy("doctor")
    seen = (ids.groupBy("doctor", *IDENTITY)
            .agg(F.count(F.lit(1)).alias("_loads"), F.max("_later").alias("_new"), F.min("_later").alias("_in_later"))
            .withColumn("_both", F.max("_new").over(in_loads) & ~F.min("_in_later").over(in_loads)))
    return (seen.where("_both and _loads = 1").join(totals.select("doctor", "amount_due"), "doctor", "left")
            .select("doctor", F.when(F.col("_new"), "new").otherwise("old").alias("change"), *IDENTITY, "amount_due"))


def payee_registry_matches(payees: DataFrame, registry: DataFrame, max_edits: int) -> DataFrame:
    """Registered names within ``max_edits`` edits of each payee (``doctor``, ``amount_due``).

    Names are compared folded.  Two texts that few edits set apart become equal when each
    loses as many characters, so both sides are indexed under all their shortened forms
    and hash-joined on them; the edit distance then confirms the pairs.
    """
    def forms(names: DataFrame, name: str) -> DataFrame:
        shorter = F.array(name)
        for _ in range(max_edits):
            shorter = F.array_distinct(F.concat(shorter, F.flatten(F.transform(shorter, one_edit_shorter))))
        return names.select(name).distinct().select(name, F.explode(shorter).alias("form"))

    payees = payees.withColumn("_payee", fold_name("doctor"))
    names = registered_names(registry).select(F.col("doctor").alias("registered_name"),
                                              fold_name("doctor").alias("_name"))
    near = (forms(payees, "_payee").join(forms(names, "_name"), "form").select("_payee", "_name").distinct()
            .withColumn("edits", F.levenshtein("_payee", "_name")).where(F.col("edits") <= max_edits))
    return (payees.join(near, "_payee").join(names, "_name")
            .select("doctor", "registered_name", "edits", "amount_due"))
