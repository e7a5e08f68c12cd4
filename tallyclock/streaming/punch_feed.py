"""Continuous punch loading and the tables kept current from it.

The punch feed is a folder (or glob) of Parquet files that terminals' exports
land in; Structured Streaming reads it in file order. Each micro-batch is
handled in ``foreachBatch`` and published in one step. When a batch is
replayed after a restart, what it had published already is recognised and
nothing is counted twice.

* :func:`run_punch_ingest` validates, quarantines and de-duplicates against
  the punch table (only the date partitions the batch touches), then appends.
* :func:`run_device_hourly` also refreshes hourly terminal counts, replacing
  only the dates the batch touched.
* :func:`run_shift_facts` counts a batch's punches into the stored shift
  summaries, however late they are; earlier punches are not read again.
* :func:`run_calendar_refresh` does the same and then rebuilds one month's
  calendar from the summaries.

Progress is checkpointed beside the tables, so a stopped job restarts where
it left off.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..dealing import parts_for
from ..operators.analytics import device_hourly_punch_counts
from ..plans import daily, monthly
from ..plans.summaries import count_in, start_summaries
from ..sources.ingest import clean_punches, quarantined_punches, validate_punches
from ..sources.published import MORE, PARTS, publish, published
from ..sources.schemas import ATTENDANCE
from ..sources.tables import Tables


def punch_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The punch feed as a stream, read with the declared schema."""
    reader = spark.readStream.schema(ATTENDANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def drain(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand every batch that is waiting to ``handler``, from where the last run ended."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _dates(df: DataFrame, column: str) -> list:
    """Distinct dates of a batch: bounded by the calendar, not by the data."""
    return [r[0] for r in df.select(column).distinct().collect()]


def ingest_batch(batch: DataFrame, punches_path: str, quarantine_path: str) -> list:
    """Load one batch; returns the dates of its valid punches.

    These include dates whose punches an interrupted run has stored already, so
    whatever is derived from them is brought up to date on the second attempt.
    """
    spark = batch.sparkSession
    validated = validate_punches(batch).persist()
    try:
        clean = clean_punches(validated)
        bad = quarantined_punches(validated)
        dates = _dates(clean, "punch_date")
        loaded = published(spark, punches_path, clean.schema)
        if loaded is not None:
            seen = loaded.where(F.col("punch_date").isin(dates)).select("punch_id")
            clean = clean.join(seen, "punch_id", "left_anti").select(*clean.columns)
        publish(clean, punches_path, "punch_date", MORE, gather=loaded is not None)
        rejected = published(spark, quarantine_path, bad.schema)
        if rejected is not None:
            bad = bad.join(rejected.select("punch_id"), "punch_id", "left_anti").select(*bad.columns)
        publish(bad, quarantine_path, change=MORE)
        return dates
    finally:
        validated.unpersist()


def run_punch_ingest(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Drain the feed into ``folder``/punches and ``folder``/quarantine."""
    punches_path = posixpath.join(folder, "punches")
    quarantine_path = posixpath.join(folder, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, punches_path, quarantine_path)

    drain(punch_feed(spark, source, max_files_per_trigger), handle, posixpath.join(folder, "_checkpoint"))
    return punches_path, quarantine_path


def run_device_hourly(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keep ``folder``/device_hourly current as the feed arrives."""
    punches_path = posixpath.join(folder, "punches")
    quarantine_path = posixpath.join(folder, "quarantine")
    hourly_path = posixpath.join(folder, "device_hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = ingest_batch(batch, punches_path, quarantine_path)
        if not dates:
            return
        # Hours of a date only hold punches of that date: recount those
        # dates whole and replace their partitions.
        punches = published(spark, punches_path).where(F.col("punch_date").isin(dates))
        counts = device_hourly_punch_counts(punches, parts_for(punches)).withColumn("hour_date", F.to_date("hour"))
        publish(counts, hourly_path, "hour_date", PARTS)

    drain(punch_feed(spark, source, max_files_per_trigger), handle, posixpath.join(folder, "_checkpoint"))
    return hourly_path


def run_shift_facts(
    spark: SparkSession,
    tables: Tables,
    source: str,
    folder: str,
    as_of,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keep ``folder``/shift_facts equal to the shift summaries of all punches so far."""
    facts_path = posixpath.join(folder, "shift_facts")
    # Every rostered shift starts with no punches.
    start_summaries(tables.replace(attendance=spark.createDataFrame([], ATTENDANCE)), facts_path, as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_in(tables, batch, facts_path, as_of, f"batch-{batch_id}")

    drain(punch_feed(spark, source, max_files_per_trigger), handle, posixpath.join(folder, "_checkpoint"))
    return facts_path


def run_calendar_refresh(
    spark: SparkSession,
    tables: Tables,
    source: str,
    folder: str,
    start,
    end,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keep the calendar for [start, end] in ``folder``/calendar current after every batch."""
    facts_path = posixpath.join(folder, "shift_facts")
    calendar_path = posixpath.join(folder, "calendar")
    in_range = F.col("PDATE").between(*monthly.month_bounds(start, end))
    tables = tables.replace(roster=tables.roster.where(in_range))
    start_summaries(tables.replace(attendance=spark.createDataFrame([], ATTENDANCE)), facts_path, False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_in(tables, batch, facts_path, False, f"batch-{batch_id}")
        rows = monthly.day_rows(tables, start, end, facts=daily.monthly_grouping(published(spark, facts_path)))
        publish(monthly.attendance_calendar(rows, None, 0, monthly.people(tables, start, end)), calendar_path)

    drain(punch_feed(spark, source, max_files_per_trigger), handle, posixpath.join(folder, "_checkpoint"))
    return calendar_path


__all__ = [
    "drain",
    "punch_feed",
    "run_punch_ingest",
    "run_device_hourly",
    "run_shift_facts",
    "run_calendar_refresh",
]
