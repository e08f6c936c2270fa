"""Messages of pages whose IDs are very large."""

from pyspark.sql import functions as F

from stopweave.plans.publish import publish
from stopweave.sinks.messages import read_messages
from stopweave.sources.tables import PAGE_SCHEMA


def test_large_page_ids_keep_their_order(spark, tmp_path):
    # Made up for the test.
    body = "".join(f"<h2>Trip {t}</h2><table><tr><th>ons</th></tr><tr><td>{t}</td></tr></table>" for t in (1, 2))
    pages = spark.createDataFrame([], PAGE_SCHEMA).unionByName(
        spark.range(3).select(
            (F.lit(9 * 10**18) - F.col("id")).alias("page_id"),
            F.lit("7").alias("vehicle_id"),
            F.timestamp_seconds(F.lit(1_790_000_000)).alias("requested_at"),
            F.lit(200).alias("status"),
            F.lit(body).alias("body"),
            F.lit(None).cast("string").alias("error"),
        )
    )
    first, later = pages.where("page_id < 9000000000000000000"), pages
    for sent in (first, later):
        publish(sent, f"{tmp_path}/messages")
    got = [(r.page_id - 9 * 10**18, r.seq) for r in read_messages(spark, f"{tmp_path}/messages").orderBy("delivery_id").collect()]
    assert got == [(page, seq) for page in (-2, -1, 0) for seq in (0, 1)]
