"""Stages from documents to sequences on small made-up rows."""

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, source string, text string"


def text(rng, n=60):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def apply(spark, stage, rows):
    found = stage(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    return sorted(map(tuple, found), key=repr)


def test_documents_without_id_stay(spark):
    rng = random.Random(1)
    rows = [(None, "a", text(rng)) for _ in range(4)] + [(i, "a", text(rng)) for i in range(4)]
    near = (None, "a", rows[5][2] + " more")
    for stage in (pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.mix):
        assert set(apply(spark, stage, rows)) == set(rows)
    assert apply(spark, pipeline.drop_near_copies, [*rows, near]) == sorted(rows, key=repr)


def test_rows_that_share_an_id_are_judged_each_by_itself(spark):
    rng = random.Random(2)
    one, two, three = text(rng), text(rng), text(rng)
    equal = [(1, "a", one)] * 3 + [(2, "a", two), (2, "b", two), (None, "a", three), (None, "a", three)]
    assert apply(spark, pipeline.drop_exact_copies, equal) == [(1, "a", one), (2, "a", two), (None, "a", three)]

    rows = [(1, "a", one), (5, "a", one + " more"), (5, "a", two), (5, "a", three), (5, "a", three + " more")]
    kept = apply(spark, pipeline.drop_near_copies, rows)
    assert len(kept) == 3 and {rows[0], rows[2]} < set(kept)

    mixed = apply(spark, pipeline.mix, [(7, "a", text(rng)) for _ in range(5)])
    assert len(mixed) == len(set(mixed)) == 5


def test_near_copies_are_dropped_where_the_texts_are(spark):
    """A few ids come to the made-up texts, not the texts to them."""
    rng = random.Random(3)
    rows = [(i, "a", text(rng)) for i in range(5)]
    rows.append((9, "a", rows[0][2] + " more"))
    kept = pipeline.drop_near_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert "hashpartitioning(_row" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
