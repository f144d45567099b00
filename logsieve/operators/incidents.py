"""Incidents: stretches of time in which errors pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import timefmt
from logsieve.operators.history import dedupe_history

SLOT_SECONDS = 600
SLOTS_A_DAY = 86400 // SLOT_SECONDS


def _slot(ts: Column) -> Column:
    """Number of the ten-minute UTC slot since the epoch."""
    return F.floor(F.unix_seconds(ts) / SLOT_SECONDS).cast("long")


def _slot_start(slot: Column) -> Column:
    return F.timestamp_seconds(slot * SLOT_SECONDS)


def incident_slots(counts: DataFrame, least_errors: int = 5, times_median: int = 5) -> DataFrame:
    """The hit slots of ``counts`` (``slot``, ``errors``), each with the first and last
    slot of its incident.

    A slot is hit when it has ``least_errors`` and ``times_median`` times the median of
    its day, whose empty slots count as 0. Adjacent hit slots are one incident, also
    across midnight. Rows are slots of time here, 144 a day however many records there
    are, so all hit slots fit one ordered window.
    """
    day = F.floor(F.col("slot") / SLOTS_A_DAY).alias("day")
    filled = F.sort_array(F.collect_list("errors"))
    daily = counts.groupBy(day).agg(filled.alias("filled"), F.collect_list(F.struct("slot", "errors")).alias("slots"))
    every = F.concat(F.array_repeat(F.lit(0).cast("long"), F.lit(SLOTS_A_DAY) - F.size("filled")), F.col("filled"))
    median = (F.get(every, F.lit(SLOTS_A_DAY // 2 - 1)) + F.get(every, F.lit(SLOTS_A_DAY // 2))) / 2
    slots = daily.select(median.alias("median"), F.inline("slots"))
    hit = slots.where((F.col("errors") >= least_errors) & (F.col("errors") >= times_median * F.col("median")))
    # Adjacent slots differ from their rank by the same number.
    run = F.col("slot") - F.row_number().over(Window.orderBy("slot"))
    whole = Window.partitionBy("_run")
    return hit.select("slot", run.alias("_run")).select(
        "slot", F.min("slot").over(whole).alias("first_slot"), F.max("slot").over(whole).alias("last_slot")
    )


def incident_report(history: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per incident: its errors, processes, components in the order they failed,
    and the web requests meanwhile.

    Repeated records count once. Errors are combined per slot, pid and component before
    they meet the incidents.
    """
    event_ts = timefmt.log_event_ts(F.col("date"), F.col("time"))
    errors = dedupe_history(history.where((F.col("level") == F.lit("ERROR")) & event_ts.isNotNull()))
    grouped = errors.select("pid", "component", event_ts.alias("event_ts")).groupBy(
        _slot(F.col("event_ts")).alias("slot"), "pid", "component"
    ).agg(F.count(F.lit(1)).alias("errors"), F.min("event_ts").alias("first_ts"))
    slots = incident_slots(grouped.groupBy("slot").agg(F.sum("errors").alias("errors")))
    incident = ["first_slot", "last_slot"]
    failed = grouped.join(slots, "slot")
    totals = failed.groupBy(*incident).agg(
        F.sum("errors").alias("errors"), F.count_distinct(F.when(F.col("pid") != "", F.col("pid"))).alias("pids")
    )
    by_component = failed.groupBy(*incident, "component").agg(F.min("first_ts").alias("first_ts"))
    named = F.when(F.col("component") != "", F.struct("first_ts", "component"))
    order = by_component.groupBy(*incident).agg(F.sort_array(F.collect_list(named))["component"].alias("components"))
    web = requests.groupBy(_slot(F.col("event_ts")).alias("slot")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("failures")
    )
    web = slots.join(web, "slot").groupBy(*incident).agg(
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures")
    )
    return totals.join(order, incident).join(web, incident, "left").select(
        _slot_start(F.col("first_slot")).alias("incident_start"),
        _slot_start(F.col("last_slot") + 1).alias("incident_end"),
        "errors", "pids", "components",
        F.coalesce("requests", F.lit(0)).alias("web_requests"),
        F.coalesce("failures", F.lit(0)).alias("web_failures"),
    )
