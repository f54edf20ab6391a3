"""Building blocks: salted top-k and the size check before a broadcast."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import Window
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.operators.ranking import top_k_per_group


def test_salted_top_k_equals_plain_ranking_on_a_hot_group(spark):
    # Made-up rows: group "hot" holds most rows, with many ties in score.
    rows = [("hot", i, i % 17) for i in range(3000)] + [("cold", i, i % 5) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, id long, score int")
    order = [F.col("score").desc(), F.col("id").asc()]
    salted = top_k_per_group(df, ["g"], order, 10, salt_cols=["id"], salt_buckets=8)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_below_the_row_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(5000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert re.search(r"BroadcastHashJoin", plan(big.join(broadcast_if_small(small, 100), "k")))
        assert not re.search(r"BroadcastHashJoin", plan(big.join(broadcast_if_small(big.select("k"), 100), "k")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
