"""Connected components of link tables."""

from pyspark.sql import functions as F

from costlens.llm.components import connected_components


def test_many_links_in_a_small_file_are_not_sent_to_every_worker(spark):
    links = spark.range(1, 400_001).select("id", F.lit(0).cast("long").alias("other"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8MB")
    try:
        found = connected_components(links).agg(F.count("*"), F.max("component")).first()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert tuple(found) == (400_000, 0)
