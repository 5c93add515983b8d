"""Properties of keyed changes on generated tables: idempotence and independence from partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.operators import changes, prepare

SCHEMA = "k INT, v STRING, seq INT"
keys = st.one_of(st.none(), st.integers(0, 6))
rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.text("abc", max_size=2)), st.integers(0, 3)), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def unique_target(spark, data):
    seen, out = set(), []
    for r in data:
        if r[0] is None or r[0] not in seen:
            out.append(r)
            if r[0] is not None:
                seen.add(r[0])
    return spark.createDataFrame(out, SCHEMA)


@SETTINGS
@given(target=rows, feed=rows)
def test_upsert_is_idempotent_for_keyed_changes(spark, target, feed):
    t = unique_target(spark, target)
    c = spark.createDataFrame([r for r in feed if r[0] is not None], SCHEMA)
    once = changes.upsert(t, c, "k", order_by=["seq", "v"])
    twice = changes.upsert(once, c, "k", order_by=["seq", "v"])
    assert as_multiset(once) == as_multiset(twice)


@SETTINGS
@given(target=rows, feed=rows)
def test_delete_and_insert_ignore_are_idempotent(spark, target, feed):
    t = unique_target(spark, target)
    c = spark.createDataFrame(feed, SCHEMA)
    deleted = changes.delete_matching(t, c, "k")
    assert as_multiset(deleted) == as_multiset(changes.delete_matching(deleted, c, "k"))
    keyed = c.where("k IS NOT NULL")
    inserted = changes.insert_ignore(t, keyed, "k", order_by=["seq", "v"])
    assert as_multiset(inserted) == as_multiset(changes.insert_ignore(inserted, keyed, "k", order_by=["seq", "v"]))


@SETTINGS
@given(data=rows)
def test_fill_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = prepare.fill_type_defaults(df)
    assert as_multiset(once) == as_multiset(prepare.fill_type_defaults(once))
    assert once.where("k IS NULL OR v IS NULL").count() == 0


@SETTINGS
@given(target=rows, feed=rows, parts=st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, target, feed, parts):
    t = unique_target(spark, target)
    c = spark.createDataFrame(feed, SCHEMA)
    base = changes.cdc_merge(t, c.withColumn("op", F.lit("U")), "k", ["seq", "v"], {"v": F.col("w.v")})
    split = changes.cdc_merge(
        t.repartition(parts), c.repartition(parts).withColumn("op", F.lit("U")), "k", ["seq", "v"], {"v": F.col("w.v")}
    )
    assert as_multiset(base) == as_multiset(split)
