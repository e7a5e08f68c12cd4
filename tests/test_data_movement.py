"""Large tables move between tasks no more often than their results need."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyclock import dealing
from tallyclock.llm import simhash
from tallyclock.operators import analytics, clusters, staffing
from tallyclock.plans import daily, jobs, monthly, summaries, timesheets
from tallyclock.sources import ingest
from tallyclock.sources.schemas import ATTENDANCE, ROSTER, TABLE_SCHEMAS
from tallyclock.sources.tables import Tables
from tallyclock.workspace import stored


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


@pytest.fixture(scope="module")
def punches(spark):
    """Made-up reads of two badges, one of them stored twice."""
    at = dt.datetime(2025, 6, 1, 8)
    data = [(i, badge, at, "D1", None, at) for i, badge in ((1, "A"), (2, "B"), (2, "B"))]
    return ingest.valid_punches(ingest.validate_punches(spark.createDataFrame(data, ATTENDANCE)))


def test_double_taps_move_punches_once(punches):
    # The second move is that of the few reads just before midnight.
    reads = analytics.double_tap_collapse(punches, count_reads=False)
    assert moves(reads) == 2
    assert moves(reads.groupBy("employee_id", "punch_date", "punch_id").count()) == 2
    assert sorted(r.reads for r in analytics.double_tap_collapse(punches).collect()) == [1, 1]


def test_loaded_punches_move_once(punches):
    """Copies are dropped where the punches of a date are written."""
    clean = ingest.clean_punches(punches.withColumn("reason", F.lit(None).cast("string")))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert moves(clean) == plan.count("Exchange hashpartitioning(punch_date") == 1
    assert sorted(r.punch_id for r in clean.collect()) == [1, 2]


def test_buddy_links_move_punches_once(punches):
    assert moves(clusters.buddy_links(punches)) == 2


def test_forecast_matches_punches_once(spark, small_dir):
    """The records it draws on come from stored counts, not from a matching each."""
    forecast = timesheets.shift_turnout_forecast(Tables.load(spark, small_dir), "2025-06-16")
    assert "punch_id" not in forecast._jdf.queryExecution().executedPlan().toString()


def test_hours_of_a_shift_move_together(spark):
    """A made-up shift of nine hours is one row per date, not one per hour."""
    at = dt.datetime(2025, 6, 1, 8)
    row = "emp_key long, SHIFT string, expected_in timestamp_ntz, expected_out timestamp_ntz, actual_in timestamp_ntz, actual_out timestamp_ntz"
    report = spark.createDataFrame([(1, "A", at, at.replace(hour=17), at, at.replace(hour=17))], row)
    counts = staffing.staffing_by_hour(report, spark.createDataFrame([(1, "x")], "id long, department string"))
    assert len(counts.collect()) == 9
    assert "hashpartitioning(emp_key" in (plan := counts._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "hashpartitioning(emp_key" in line and "hour" in line]


def test_fingerprint_groups_broadcast_nothing(spark):
    docs = spark.createDataFrame([(i, f"made up text number {i % 3}") for i in range(9)], "doc_id long, text string")
    groups = simhash.simhash_groups(docs)
    groups.collect()
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_large_rosters_are_dealt_by_their_size(spark, monkeypatch):
    """With one line to a task, made-up lines ask for more tasks than the session's eight."""
    monkeypatch.setattr(dealing, "TASK_ROWS", 1)
    at = dt.datetime(2025, 6, 1, 8)
    lines = spark.createDataFrame([(f"B{i}", at.date(), "A", at, at, at) for i in range(300)], ROSTER)
    current = ingest.roster_upsert(lines)
    assert ", 300), REPARTITION_BY_NUM" in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == 300


def test_double_taps_are_dealt_by_the_number_of_punches(punches):
    reads = analytics.double_tap_collapse(punches, count_reads=False, parts=300)
    assert ", 300), REPARTITION_BY_NUM" in reads._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.punch_id for r in reads.collect()) == [1, 2]


def test_hourly_counts_move_punches_once(punches):
    assert moves(counts := analytics.device_hourly_punch_counts(punches)) <= 2
    assert "employee_id" not in "".join(re.findall(r"hashpartitioning\(.*", counts._jdf.queryExecution().executedPlan().toString()))
    assert [(r.punches, r.badges) for r in counts.collect()] == [(3, 2)]


def test_summaries_are_merged_where_they_are_written(spark):
    """A made-up summary and its update meet in the task that writes their date."""
    at = dt.datetime(2025, 6, 1, 8)
    row = (
        "employee_id string, emp_key long, name string, shift_date date, SHIFT string, expected_in timestamp_ntz, expected_out timestamp_ntz,"
        " deduct_break string, break_time string, ot_starts_after string, punch_count int, first_punch timestamp_ntz, last_punch timestamp_ntz, restated boolean"
    )
    stored = spark.createDataFrame([("A", 1, "x", at.date(), "S", at, at, None, None, None, 1, at, at, False)], row)
    merged = summaries.merge_summaries(stored, stored)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert moves(merged) == plan.count("Exchange hashpartitioning(shift_date") == 1
    assert [(r.punch_count, r.restated) for r in merged.collect()] == [(2, True)]


@pytest.fixture(scope="module")
def twice(spark):
    """A made-up shift with one punch; its roster line and its employee are stored twice."""
    at = dt.datetime(2025, 6, 2, 8)
    people = spark.createDataFrame([(1, "A", "Ann")] * 2, "id long, employee_id string, name string")
    rows = {
        "attendance": spark.createDataFrame([(1, "A", at, "D1", None, at)], ATTENDANCE),
        "roster": spark.createDataFrame([("A", at.date(), "S", at, at.replace(hour=17), at)] * 2, ROSTER),
    }
    for name in ("shifts", "employee_leaves", "leaves"):
        rows[name] = spark.createDataFrame([], TABLE_SCHEMAS[name])
    # Spark knows how small stored tables are.
    return Tables(**{name: stored(df, "test_" + name) for name, df in {"employees": people, **rows}.items()})


def test_names_do_not_move_with_shifts(twice):
    facts = daily.shift_facts(twice, as_of=False)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "SHIFT#" in line and "name#" in line]
    assert [(r.emp_key, r.name, r.punch_count) for r in facts.collect()] == [(1, "Ann", 4)]


def test_stored_summaries_move_once_for_calendars_and_never_for_the_report(twice):
    facts = stored(daily.shift_facts(twice, as_of=False), "test_facts")
    report = daily.daily_report(twice, as_of="2025-07-01", facts=facts)
    assert moves(report) == 0
    assert [(r.name, r.total_records) for r in report.collect()] == [("Ann", 1)]
    days = monthly.day_rows(twice, whole_roster=True, facts=daily.monthly_grouping(jobs._by_person(facts)))
    calendars = monthly.monthly_close_calendars(days)
    assert moves(calendars) == 1
    assert [(r.name, str(r.month)) for r in calendars.collect()] == [("Ann", "2025-06-01")]
