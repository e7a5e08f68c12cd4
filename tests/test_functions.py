"""Column helpers: search patterns and duration formats."""

from pyspark.sql import functions as F

from tallyclock.functions.timecalc import contains_ci, h_mm, hhmm, hours_2dp, like_pattern, norm_code


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern("ka") == "%ka%"
    assert like_pattern("a_b%") == "%a_b%%"
    assert like_pattern(r"a\_b") == r"%a\_b%"
    assert like_pattern(r"a\qb") == "%aqb%"
    assert like_pattern("a\\") == "%a%"


def test_duration_formats(spark):
    micros = [0, 59_999_999, 60_000_000, 3_600_000_000 * 123 + 5 * 60_000_000 + 7, None]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = df.select(hhmm("m").alias("a"), h_mm("m").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [
        ("00:00", "0:00"),
        ("00:00", "0:00"),
        ("00:01", "0:01"),
        ("123:05", "123:05"),
        (None, None),
    ]


def test_rounded_hours_are_half_up_and_exact(spark):
    df = spark.createDataFrame([(701_000_000,), (702_000_000,), (18_000_000,)], "m long")
    got = [str(r[0]) for r in df.select(hours_2dp("m")).collect()]
    assert got == ["0.19", "0.20", "0.01"]


def test_code_normalization_and_search(spark):
    df = spark.createDataFrame([(" day ",), ("Night",), ("\tEVE",), (None,)], "c string")
    codes = [r[0] for r in df.select(norm_code("c")).collect()]
    assert codes == ["DAY", "NIGHT", "\tEVE", None]
    hits = [r[0] for r in df.select(contains_ci("c", "IGH")).collect()]
    assert hits == [False, True, False, False]
    assert df.where(contains_ci(F.col("c"), "%")).count() == 3
