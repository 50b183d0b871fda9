"""Intermediate tables in the shared folder."""

from pyspark.sql import functions as F

from lexgraph.session import stored


def test_a_stored_table_is_computed_once(spark):
    table = stored(spark.range(20).select("id", F.expr("uuid()").alias("mark"), F.array("id").alias("ids")), "rows")
    first = sorted(map(tuple, table.collect()))
    assert first == sorted(map(tuple, table.collect())) and len(first) == 20
