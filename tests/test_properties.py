"""Laws the queries must obey, and checks against brute-force versions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from golden import golden_tables
from tallyclock.operators import analytics, clusters, quality
from tallyclock.operators.graph import connected_components
from tallyclock.operators.matching import match_punches, punch_windows, roster_employees
from tallyclock.plans import daily, jobs, monthly, summaries
from tallyclock.plans.sql_entry import register_report_function
from tallyclock.sources import ingest
from tallyclock.sources.published import published
from tallyclock.sources.schemas import ATTENDANCE, EMPLOYEE_LEAVES, EMPLOYEES
from tallyclock.sources.tables import Tables, feed_path
from tallyclock.streaming import punch_feed

AS_OF = "2025-07-15"


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables.load(spark, small_dir)


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_punch_order_does_not_matter(tables):
    shuffled = tables.replace(attendance=tables.attendance.orderBy(F.rand(7)).repartition(5))
    a = daily.shift_facts(tables, as_of=AS_OF)
    b = daily.shift_facts(shuffled, as_of=AS_OF)
    assert _sorted(a) == _sorted(b)


def test_hot_badge_day_is_split_and_counted_exactly(spark, tables):
    """One badge-day with far more punches than all others."""
    shift = tables.roster.where("SHIFT = 'DAY' AND EMPID = 'POOL-0001'").orderBy("PDATE").limit(1)
    hot = shift.select(
        F.explode(F.sequence(F.lit(0), F.lit(299_999))).alias("n"), "EMPID", "INPUNCH"
    ).select(
        (F.col("n") + 10_000_000).cast("long").alias("punch_id"),
        F.col("EMPID").alias("employee_id"),
        (F.col("INPUNCH") + F.make_dt_interval(secs=F.pmod("n", F.lit(3600)))).alias("datetime"),
        F.lit("T").alias("device_id"),
        F.lit(None).cast("string").alias("punch_type"),
        F.col("INPUNCH").alias("received_at"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        windows = punch_windows(roster_employees(tables.roster, tables.employees))
        matches = match_punches(windows, hot.repartition(8))
        assert matches.select("punch_id").distinct().count() == 300_000
        matches.write.format("noop").mode("overwrite").save()
        rows = matches.groupBy("shift_date").count()
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_pages_concatenate_to_the_report(tables):
    total = daily.daily_report(tables, as_of=AS_OF).count()
    assert daily.daily_report_page(tables, as_of=AS_OF, limit=None, offset=None).count() == min(total, 1000)
    pages = []
    offset = 0
    while offset < total:
        pages += rows_of_spark(daily.daily_report_page(tables, as_of=AS_OF, limit=1000, offset=offset))
        offset += 1000
    assert pages == rows_of_spark(daily.daily_report_page(tables, as_of=AS_OF, limit=total, offset=0))
    assert daily.daily_report_page(tables, as_of=AS_OF, limit=10, offset=total).count() == 0


def test_monthly_pages_concatenate(tables):
    rows = monthly.day_rows(tables, "2025-03-01", "2025-03-31")
    whole = rows_of_spark(monthly.monthly_grid_paged(rows, None, 0))
    parts = []
    for off in range(0, len(whole), 4):
        parts += rows_of_spark(monthly.monthly_grid_paged(rows, 4, off))
    assert parts == whole


def test_workdays_only_never_exceeds_all_worked(tables):
    totals = monthly.monthly_totals(monthly.day_rows(tables, "2025-03-01", "2025-03-31"))
    assert totals.where(F.col("seconds_workdays_only") > F.col("seconds_all_worked")).count() == 0


def test_search_term_case_does_not_matter(tables):
    a = daily.daily_report(tables, as_of=AS_OF, search_term="ka", filter_by="name")
    b = daily.daily_report(tables, as_of=AS_OF, search_term="KA", filter_by="name")
    assert _sorted(a) == _sorted(b)
    assert daily.daily_report(tables, as_of=AS_OF, search_term="zzz", filter_by="other").count() == 0
    everything = daily.daily_report(tables, as_of=AS_OF)
    assert daily.daily_report(tables, as_of=AS_OF, search_term="zzz", filter_by="all").count() == everything.count()


def test_status_search_equals_filtered_report(tables):
    report = daily.daily_report(tables, as_of=AS_OF).drop("total_records")
    expected = report.where(F.lower("status").contains("missing"))
    got = daily.daily_report(tables, as_of=AS_OF, search_term="missing", filter_by="status")
    assert _sorted(got.drop("total_records")) == _sorted(expected)
    assert got.select("total_records").distinct().collect()[0][0] == expected.count()


def test_session_time_zone_does_not_matter(spark, tables):
    before = _sorted(daily.daily_report(tables, as_of=AS_OF))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = _sorted(daily.daily_report(tables, as_of=AS_OF))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_sql_function_matches_dataframe_filters(spark, tables):
    name = register_report_function(spark, tables)
    got = spark.sql(
        f"SELECT * FROM {name}(as_of => DATE'2025-03-15', start_date => DATE'2025-02-01',"
        " end_date => DATE'2025-03-31', row_limit => 100000)"
    )
    expected = daily.daily_report(tables, as_of="2025-03-15", start="2025-02-01", end="2025-03-31")
    assert _sorted(got) == _sorted(expected)
    by_status = spark.sql(
        f"SELECT * FROM {name}(as_of => DATE'2025-07-15', search_term => 'missing', filter_by => 'status',"
        " row_limit => 100000)"
    )
    assert _sorted(by_status) == _sorted(
        daily.daily_report(tables, as_of=AS_OF, search_term="missing", filter_by="status")
    )


def _split_feed(spark, tables, parts: int) -> str:
    """Write the punch table as several files, oldest first, plus a file of repeats."""
    folder = tempfile.mkdtemp(prefix="feed-")
    raw = tables.attendance.withColumn("_part", F.pmod(F.col("punch_id"), F.lit(parts)))
    for i in range(parts):
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _feed_files(folder):
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder)) if d.startswith("part")]


def test_stream_ingest_equals_batch_and_survives_restart(spark, tables, scratch):
    feed = _split_feed(spark, tables, 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    files = []
    for f in _feed_files(feed):
        files += [os.path.join(f, x) for x in os.listdir(f) if x.endswith(".parquet")]
    # First run sees two files; the restart sees them all plus a repeat of the first.
    for i, path in enumerate(files[:2]):
        os.link(path, os.path.join(landing, f"{i:03d}.parquet"))
    punches, quarantine = punch_feed.run_punch_ingest(spark, landing, scratch, max_files_per_trigger=1)
    for i, path in enumerate(files[2:] + files[:1], start=2):
        os.link(path, os.path.join(landing, f"{i:03d}.parquet"))
    punch_feed.run_punch_ingest(spark, landing, scratch, max_files_per_trigger=1)
    got = published(spark, punches).select(
        "punch_id", "employee_id", "datetime", "device_id", "punch_type", "received_at", "punch_date"
    )
    assert _sorted(got) == _sorted(ingest.punch_ingest(tables.attendance))
    bad = published(spark, quarantine)
    assert _sorted(bad) == _sorted(ingest.punch_quarantine(tables.attendance))


def test_stream_shift_facts_equal_batch(spark, tables, scratch):
    feed = _split_feed(spark, tables, 3)
    source = os.path.join(feed, "part*")
    path = punch_feed.run_shift_facts(spark, tables, source, scratch, AS_OF, max_files_per_trigger=1)
    got = published(spark, path).select(*daily.FACT_KEY, "punch_count", "first_punch", "last_punch")
    expected = daily.shift_facts(tables, as_of=AS_OF).select(
        *daily.FACT_KEY, "punch_count", "first_punch", "last_punch"
    )
    assert _sorted(got) == _sorted(expected)


def test_nightly_run_resumes_after_a_stop(spark, tables, scratch):
    partial = jobs.nightly_attendance_run(spark, tables, scratch, AS_OF, stop_after=3)
    assert partial.count() == 3
    resumed = jobs.nightly_attendance_run(spark, tables, scratch, AS_OF)
    again = jobs.nightly_attendance_run(spark, tables, scratch, AS_OF)
    counts = {r["table_name"]: r["rows"] for r in resumed.collect()}
    assert counts == {r["table_name"]: r["rows"] for r in again.collect()}
    assert set(counts) == set(jobs.NIGHTLY_TABLES)
    assert counts["daily_report"] == daily.daily_report(tables, as_of=AS_OF).count()
    assert counts["punches"] == ingest.punch_ingest(tables.attendance).count()


def test_restatement_equals_full_rebuild(tables, scratch):
    cols = [*daily.FACT_KEY, "punch_count", "first_punch", "last_punch"]
    cut = "2025-04-01 00:00:00"
    restated = jobs.late_punch_restatement(tables, scratch, cut, AS_OF)
    assert _sorted(restated.select(*cols)) == _sorted(daily.shift_facts(tables, as_of=AS_OF).select(*cols))
    early = daily.shift_facts(tables.replace(attendance=tables.attendance.where(f"received_at < '{cut}'")), as_of=AS_OF)
    unchanged = restated.where("not restated").select(*cols)
    assert unchanged.exceptAll(early.select(*cols)).count() == 0
    assert restated.where("restated").select(*cols).intersectAll(early.select(*cols)).count() == 0
    assert restated.where("restated").count() > 0
    # Late punches that have been counted are not counted again.
    assert _sorted(jobs.late_punch_restatement(tables, scratch, cut, AS_OF)) == _sorted(restated)


def test_late_punches_are_matched_alone(tables, scratch):
    """Punches that the stored summaries hold are not read again."""
    summaries.start_summaries(tables, scratch, AS_OF)
    before = _sorted(published(tables.spark, scratch))
    one = tables.attendance.join(daily.punch_matches(tables, AS_OF).select("punch_id").limit(1), "punch_id", "left_semi")
    one = one.select(*tables.attendance.columns).limit(1)
    summaries.count_in(tables.replace(attendance=None), one, scratch, AS_OF, "one")
    after = published(tables.spark, scratch)
    changed = after.where("restated").count()
    assert 1 <= changed <= 3
    assert len(set(before) - set(_sorted(after))) == changed and after.count() == len(before)


def test_a_batch_that_comes_again_counts_once(spark, tables, scratch):
    """A stop between publishing a batch and noting the stream's progress."""
    summaries.start_summaries(tables.replace(attendance=tables.attendance.limit(0)), scratch, AS_OF)
    for label in ("batch-0", "batch-0"):
        summaries.count_in(tables, tables.attendance, scratch, AS_OF, label)
    cols = [*daily.FACT_KEY, "punch_count", "first_punch", "last_punch"]
    assert _sorted(published(spark, scratch).select(*cols)) == _sorted(daily.shift_facts(tables, as_of=AS_OF).select(*cols))


def _brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    import random

    rng = random.Random(3)
    vertices = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["label"] for r in connected_components(v, e).collect()}
    assert got == _brute_components(vertices, edges)


def _punches(spark, rows):
    base = dt.datetime(2025, 3, 1)
    data = []
    for pid, badge, seconds, device in rows:
        t = base + dt.timedelta(seconds=seconds)
        data.append((pid, badge, t, device, None, t + dt.timedelta(seconds=1)))
    return ingest.punch_ingest(spark.createDataFrame(data, ATTENDANCE))


def test_double_tap_collapse_matches_brute_force(spark):
    day = 86400
    rows = [
        (1, "A", 100, "D1"), (2, "A", 102, "D1"), (3, "A", 105, "D1"), (4, "A", 109, "D1"),
        (5, "A", day - 1, "D2"), (6, "A", day + 1, "D2"), (7, "A", day + 4, "D2"),
        (8, "B", 100, "D1"), (9, "B", 100, "D1"), (10, "B", 104, "D1"),
        (11, "A", 2 * day + 50, "D3"),
    ]
    got = {(r["punch_id"], r["reads"]) for r in analytics.double_tap_collapse(_punches(spark, rows)).collect()}
    # Brute force: per badge, in time order, a read within 3 s of the previous joins its group.
    expected = set()
    for badge in ("A", "B"):
        reads = sorted((s, pid) for pid, b, s, _ in rows if b == badge)
        start, count, prev = None, 0, None
        for s, pid in reads:
            if prev is None or s - prev > 3:
                if start is not None:
                    expected.add((start, count))
                start, count = pid, 0
            count += 1
            prev = s
        expected.add((start, count))
    assert got == expected


def test_overlapping_spans_match_brute_force(spark):
    spans = [
        (1, 10, dt.date(2025, 1, 1), dt.date(2025, 1, 5), 1),
        (2, 10, dt.date(2025, 1, 5), dt.date(2025, 1, 9), 2),
        (3, 10, dt.date(2025, 1, 1), dt.date(2025, 1, 2), 1),
        (4, 10, dt.date(2025, 1, 10), None, 1),
        (5, 10, dt.date(2025, 1, 8), dt.date(2025, 1, 3), 1),
        (6, 11, dt.date(2025, 1, 1), dt.date(2025, 1, 1), 3),
        (7, 11, dt.date(2025, 1, 1), dt.date(2025, 1, 1), 3),
    ]
    df = spark.createDataFrame(spans, EMPLOYEE_LEAVES)
    got = {
        (r["leave_id_a"], r["leave_id_b"], r["overlap_days"], r["same_type"])
        for r in quality.overlapping_leave_spans(df).collect()
    }
    ok = [s for s in spans if s[3] is not None and s[2] <= s[3]]
    expected = set()
    for a in ok:
        for b in ok:
            if a[1] == b[1] and a[0] < b[0]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo <= hi:
                    expected.add((a[0], b[0], (hi - lo).days + 1, a[4] == b[4]))
    assert got == expected


def test_buddy_clusters(spark):
    rows = []
    pid = 0
    for d in range(6):
        base = d * 86400 + 8 * 3600
        for badge, off in (("A", 0), ("B", 3), ("C", 4 if d < 4 else 60)):
            pid += 1
            rows.append((pid, badge, base + off, "D1"))
    got = {r["employee_id"]: (r["cluster_id"], r["cluster_size"], r["links"]) for r in
           clusters.buddy_punch_clusters(_punches(spark, rows)).collect()}
    assert got == {"A": ("A", 2, 1), "B": ("A", 2, 1)}


def test_identity_clusters(spark):
    # Made-up people for the test.
    emps = [
        (1, "0000001", "Ana  Lima", "Ops"),
        (2, "0000002", " ana lima ", "Ops"),
        (3, "0000002", "Other Person", "HR"),
        (4, "0000004", "Ana Lima", "HR"),
        (5, "0000005", None, "Ops"),
    ]
    df = spark.createDataFrame(emps, EMPLOYEES)
    got = {r["id"]: (r["person_id"], r["person_size"]) for r in clusters.employee_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_single_shift_assignment_gives_each_punch_one_shift(tables):
    matches = daily.punch_matches(tables, as_of=AS_OF)
    assigned = daily.single_shift_assignment(matches)
    assert assigned.count() == matches.select("punch_id").distinct().count()
    assert assigned.groupBy("punch_id").count().where("count > 1").count() == 0


def test_golden_night_punch_counts_twice(spark):
    t = golden_tables(spark)
    extra = spark.createDataFrame(
        [("G11", dt.date(2025, 6, 3), "WEEKLY OFF", None, None, dt.datetime(2025, 5, 1))],
        t.roster.schema,
    )
    t2 = t.replace(roster=t.roster.unionByName(extra))
    rows = {(r["employee_id"], r["shift_date"]): r["punch_count"] for r in
            daily.daily_report(t2, as_of="2025-07-01").collect()}
    assert rows[("G11", dt.date(2025, 6, 2))] == 2
    assert rows[("G11", dt.date(2025, 6, 3))] == 1


def test_roster_merge_is_idempotent_and_keeps_history(spark, tables, scratch):
    current1 = _sorted(jobs.merge_roster_tables(spark, tables.roster, scratch))
    history1 = _sorted(published(spark, scratch + "/history"))
    assert _sorted(jobs.merge_roster_tables(spark, tables.roster, scratch)) == current1
    assert _sorted(published(spark, scratch + "/current")) == current1
    assert _sorted(published(spark, scratch + "/history")) == history1
    assert current1 == _sorted(ingest.roster_upsert(tables.roster))
    assert len(history1) > 0


def test_month_tables_replace_only_their_month(spark, tables, scratch):
    march = monthly.monthly_grid(monthly.day_rows(tables, "2025-03-01", "2025-03-31"))
    april = monthly.monthly_grid(monthly.day_rows(tables, "2025-04-01", "2025-04-30"))
    path = scratch + "/grids"
    jobs.publish_month(march, path, "2025-03-01")
    jobs.publish_month(april, path, "2025-04-01")
    again = jobs.publish_month(march, path, "2025-03-01")
    assert again.collect() == march.collect()
    stored = published(spark, path)
    assert stored.where("month = DATE'2025-03-01'").count() == march.count()
    assert stored.where("month = DATE'2025-04-01'").count() == april.count()


def test_a_run_for_another_date_in_between(spark, tables, scratch):
    """A stopped nightly run doesn't take tables of another run date for its own."""
    jobs.nightly_attendance_run(spark, tables, scratch, AS_OF, stop_after=5)
    jobs.nightly_attendance_run(spark, tables, scratch, "2025-03-15")
    jobs.nightly_attendance_run(spark, tables, scratch, AS_OF)
    punched = published(spark, scratch + "/shift_facts").agg(F.sum("punch_count")).first()
    assert punched == daily.shift_facts(tables, as_of=AS_OF).agg(F.sum("punch_count")).first()


def test_first_batch_that_stops_half_way_leaves_no_repeats(spark, small_dir, scratch):
    feed = feed_path(small_dir, "attendance")
    clean = ingest.punch_ingest(spark.read.parquet(feed))
    clean.limit(500).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(
        "punch_date"
    ).parquet(f"{scratch}/punches/version=000000001.more.")
    punches, _ = punch_feed.run_punch_ingest(spark, feed, scratch)
    assert _sorted(published(spark, punches).select(*clean.columns)) == _sorted(clean)


def test_people_count_equals_report_people(tables):
    for kw in ({}, {"search_term": "ka"}):
        rows = monthly.day_rows(tables, "2025-05-15", "2025-06-15", **kw)
        counted = monthly.people(tables, "2025-05-15", "2025-06-15", **kw)
        assert _sorted(counted) == _sorted(monthly.employee_list(rows))


def test_report_count_without_punches_equals_rows(tables):
    for kw in ({}, {"start": "2025-03-01", "end": "2025-03-31"}, {"search_term": "ay", "filter_by": "shift"}):
        report = daily.daily_report(tables, as_of=AS_OF, **kw)
        n = report.count()
        assert n > 0
        totals = {r[0] for r in report.select("total_records").distinct().collect()}
        assert totals == {n}


def test_approx_daily_punchers_within_two_percent(tables):
    clean = ingest.punch_ingest(tables.attendance)
    exact = {r[0]: r[1] for r in clean.groupBy("punch_date").agg(F.countDistinct("employee_id")).collect()}
    for r in analytics.approx_daily_punchers(clean).collect():
        assert abs(r["badges_est"] - exact[r["punch_date"]]) <= 0.02 * exact[r["punch_date"]]


def test_approx_quantiles_within_rank_tolerance(tables):
    import math

    facts = daily.shift_facts(tables, as_of=AS_OF)
    got = {(r["code"], r["month"]): r for r in analytics.approx_shift_hours_quantiles(facts).collect()}
    hours = {}
    net = daily.net_worked(facts).where("punch_count > 1")
    for r in net.select(F.upper(F.trim("SHIFT")).alias("code"), F.trunc("shift_date", "month").alias("m"),
                        (F.col("net_seconds").cast("double") / 3600).alias("h")).collect():
        hours.setdefault((r["code"], r["m"]), []).append(r["h"])
    for key, values in hours.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[key][col]) < 1e-9]
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_double_tap_chain_across_hours_matches_brute_force(spark):
    # One badge reads every 2 s from 10:59:58 to 12:00:10, then once more later;
    # the whole run is one chain spanning three clock hours.
    start = 10 * 3600 + 59 * 60 + 58
    rows = [(i + 1, "A", start + 2 * i, "D1") for i in range(((12 * 3600 + 10) - start) // 2 + 1)]
    rows.append((len(rows) + 1, "A", 13 * 3600, "D1"))
    rows.append((len(rows) + 1, "B", start, "D2"))
    got = {(r["punch_id"], r["reads"]) for r in analytics.double_tap_collapse(_punches(spark, rows)).collect()}
    a_reads = [r for r in rows if r[1] == "A"]
    assert got == {(1, len(a_reads) - 1), (len(a_reads), 1), (len(rows), 1)}


def test_one_summary_serves_cutoff_and_monthly_grouping(tables):
    base = daily.shift_facts(tables, as_of=False)
    cols = [*daily.FACT_KEY, "punch_count", "first_punch", "last_punch"]
    for as_of in ("2025-03-15", AS_OF):
        assert _sorted(daily.with_cutoff(base, as_of).select(*cols)) == _sorted(
            daily.shift_facts(tables, as_of=as_of).select(*cols)
        )
    rows_direct = monthly.day_rows(tables, "2025-03-01", "2025-03-31")
    rows_derived = monthly.day_rows(tables, "2025-03-01", "2025-03-31", facts=daily.monthly_grouping(base))
    assert _sorted(monthly.day_cells(rows_direct)) == _sorted(monthly.day_cells(rows_derived))


def test_nightly_tables_equal_direct_results(spark, tables, scratch):
    jobs.nightly_attendance_run(spark, tables, scratch, AS_OF)
    cols = [*daily.FACT_KEY, "punch_count", "first_punch", "last_punch"]
    stored = published(spark, scratch + "/shift_facts").select(*cols)
    assert _sorted(stored) == _sorted(daily.shift_facts(tables, as_of=AS_OF).select(*cols))
    report = published(spark, scratch + "/daily_report").drop("shift_month")
    assert _sorted(report) == _sorted(daily.daily_report(tables, as_of=AS_OF))
    cal = published(spark, scratch + "/monthly_calendars")
    direct = monthly.monthly_close_calendars(monthly.day_rows(tables, whole_roster=True))
    assert _sorted(cal.select(*direct.columns)) == _sorted(direct)


def test_hourly_counts_recover_hours_of_an_interrupted_batch(spark, small_dir, scratch):
    """Punches stored before a stop are counted when the batch runs again."""
    feed = feed_path(small_dir, "attendance")
    punches, quarantine = f"{scratch}/punches", f"{scratch}/quarantine"
    punch_feed.ingest_batch(spark.read.parquet(feed), punches, quarantine)
    path = punch_feed.run_device_hourly(spark, feed, scratch)
    want = analytics.device_hourly_punch_counts(published(spark, punches))
    assert _sorted(published(spark, path).select(*want.columns)) == _sorted(want)


def test_half_written_summaries_are_rebuilt(spark, tables, scratch):
    """A nightly run ignores summaries whose write was stopped, and drops dates that left the roster."""
    half = f"{scratch}/_work/{AS_OF}/shift_summaries"
    daily.shift_facts(tables, as_of=False).limit(10).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(half)
    counts = dict(jobs.nightly_attendance_run(spark, tables, scratch, AS_OF).collect())
    assert counts["shift_facts"] == daily.shift_facts(tables, as_of=AS_OF).count()
    shorter = tables.replace(roster=tables.roster.where("PDATE < '2025-06-01'"))
    later = dt.date.fromisoformat(str(AS_OF)) + dt.timedelta(days=1)
    counts = dict(jobs.nightly_attendance_run(spark, shorter, scratch, later).collect())
    assert counts["shift_facts"] == daily.shift_facts(shorter, as_of=later).count()
