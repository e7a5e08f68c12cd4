"""Published tables: each change is seen whole or not at all."""

import pytest
from pyspark.sql import functions as F

from tallyclock.sources.published import MORE, PARTS, publish, published, versions


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table(spark, *values):
    return spark.createDataFrame(values, "n int, day string")


def stopped(df, folder):
    """Files of a write that stopped before its end."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)


def test_whole_parts_and_more(spark, scratch):
    assert published(spark, scratch) is None
    publish(table(spark, (1, "mon"), (2, "tue")), scratch, "day")
    publish(table(spark, (3, "tue"), (4, "wed")), scratch, "day", PARTS)
    assert rows(published(spark, scratch)) == [(1, "mon"), (3, "tue"), (4, "wed")]
    publish(table(spark, (5, "mon")), scratch, "day", MORE, "late")
    assert rows(published(spark, scratch)) == [(1, "mon"), (3, "tue"), (4, "wed"), (5, "mon")]
    assert [v.label for v in versions(spark, scratch)] == ["", "", "late"]
    assert rows(publish(table(spark, (6, "sun")), scratch, "day")) == [(6, "sun")]


def test_a_stopped_write_is_never_read(spark, scratch):
    first = table(spark, (1, "mon"))
    stopped(first, f"{scratch}/version=000000001.whole.")
    assert published(spark, scratch) is None
    publish(first, scratch)
    stopped(table(spark, (9, "mon")), f"{scratch}/version=000000003.more.")
    assert rows(published(spark, scratch)) == [(1, "mon")]
    assert rows(publish(table(spark, (2, "tue")), scratch, change=MORE)) == [(1, "mon"), (2, "tue")]


def test_a_write_that_fails_changes_nothing(spark, scratch):
    publish(table(spark, (1, "mon")), scratch)
    broken = table(spark, (0, "mon")).select(F.raise_error(F.lit("made up for the test")).cast("int").alias("n"), "day")
    with pytest.raises(Exception, match="made up for the test"):
        publish(broken, scratch)
    assert rows(published(spark, scratch)) == [(1, "mon")]


def test_a_table_can_be_changed_from_itself_and_be_empty(spark, scratch):
    publish(table(spark, (1, "mon")), scratch)
    old = published(spark, scratch)
    assert rows(publish(old.withColumn("n", F.col("n") + 1), scratch)) == [(2, "mon")]
    assert publish(old.limit(0), scratch, "day").count() == 0
    assert rows(old) == [(1, "mon")]
