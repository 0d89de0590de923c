"""Doctor and patient relation changes, loaded into a table keyed by the pair.

The target holds one row per (doctor_uin, patient_uin) and a name of at most
ten characters. A later `seq` is a later write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.text import code_points
from tempora.functions.time import utc_date
from tempora.operators.reduce import distinct_messages, last_write
from tempora.operators.versions import snapshot_as_of, versions
from tempora.plans.validation import first_reason
from tempora.sources.schemas import CARE_LINK_NAME_MAX

PAIR = ["doctor_uin", "patient_uin"]


def dedupe_care_links(links: DataFrame) -> DataFrame:
    """Last write per pair; NULL key parts form groups of their own, as in GROUP BY."""
    return last_write(links, PAIR, "seq").select(*links.columns)


def care_link_versions(links: DataFrame) -> DataFrame:
    """Each pair's names with the interval each was in force."""
    v = versions(links, PAIR, "updated_at", "seq")
    return v.select("doctor_uin", "patient_uin", "name", "valid_from", "valid_to", "seq")


def care_links_as_of(links: DataFrame, instant: str) -> DataFrame:
    """Each pair's row in force at `instant`."""
    return snapshot_as_of(links, PAIR, "updated_at", "seq", instant).select(*links.columns)


def care_link_reasons(links: DataFrame) -> DataFrame:
    """Distinct changes with the first reason the target cannot hold them (NULL if it can)."""
    rows = distinct_messages(links, "seq")
    reason = first_reason(
        (F.col("doctor_uin").isNull(), "null_doctor"),
        (F.col("patient_uin").isNull(), "null_patient"),
        (code_points("name") > CARE_LINK_NAME_MAX, "name_too_long"),
    )
    return rows.withColumn("reason", reason).withColumn("name_length", code_points("name").cast("int"))


def care_links_rejects(links: DataFrame) -> DataFrame:
    """The side output of the load: changes the pair-keyed target cannot hold."""
    r = care_link_reasons(links).where(F.col("reason").isNotNull())
    return r.select("seq", "doctor_uin", "patient_uin", "name", "reason", "name_length")


def care_links_fitting(links: DataFrame) -> DataFrame:
    """Distinct changes the target can hold."""
    return care_link_reasons(links).where(F.col("reason").isNull()).select(*links.columns)


def care_links_daily_log(links: DataFrame) -> DataFrame:
    """What loading each UTC day's changes writes to the pair-keyed target: rows inserted, and rows whose name changes.

    After a day the target holds the fitting change with the greatest seq of that day or
    any before, so a change with a smaller seq than one loaded earlier writes nothing.
    """
    daily = care_links_fitting(links).groupBy(utc_date("updated_at").alias("load_day"), *PAIR).agg(F.max(F.struct("seq", "name")).alias("last"))
    in_order = Window.partitionBy(*PAIR).orderBy("load_day")
    held = daily.withColumn("held", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    log = held.withColumn("before", F.lag("held").over(in_order))
    changed = F.col("before").isNull() | ~F.col("before.name").eqNullSafe(F.col("held.name"))
    return log.where(changed).select(
        "load_day", *PAIR, F.when(F.col("before").isNull(), "insert").otherwise("update").alias("action"),
        F.col("before.name").alias("old_name"), F.col("held.name").alias("new_name"),
    )
