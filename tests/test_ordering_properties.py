"""Properties of the distributed numbering: it equals a plain window and ignores partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keepwise.operators.ordering import global_row_number, latest_per_key

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)),
              st.integers(0, 5)),
    min_size=0, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 6))
def test_numbering_equals_window(spark, rows, parts):
    data = [(g, v, w, i) for i, (g, v, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, w int, id long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = global_row_number(df, order, partition_by=["g"], weight=F.col("w"), out="cum", num_partitions=parts)
    window = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("w").over(window))
    assert sorted((r.id, r.cum) for r in got.collect()) == sorted((r.id, r.cum) for r in want.collect())
    plain = global_row_number(df, order, partition_by=["g"], out="rn", num_partitions=parts)
    want_rn = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted((r.id, r.rn) for r in plain.collect()) == sorted((r.id, r.rn) for r in want_rn.collect())


def test_numbering_ignores_input_partitioning(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") * 7919 % 500).alias("k"))
    outs = [
        sorted(global_row_number(df.repartition(p), [F.col("k").asc()], out="rn", num_partitions=q).collect())
        for p, q in ((1, 1), (5, 3), (9, 8))
    ]
    assert outs[0] == outs[1] == outs[2]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 9)), max_size=40))
def test_latest_per_key_is_max(spark, rows):
    df = spark.createDataFrame([(k, o, i) for i, (k, o) in enumerate(rows)], "k string, o int, i long")
    got = {r.k: r.o for r in latest_per_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o in rows:
        want[k] = max(want.get(k, o), o)
    assert got == want
