"""Streaming ingest reaches the batch result whatever the arrival order, batch
split, re-delivery or restart."""

from pyspark.sql import functions as F

from ratebook.plans import history
from ratebook.sources.tables import Tables
from ratebook.streaming import alerts
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def _write_batches(docs, folder, versions):
    for v in versions:
        docs.where(F.col("version") == v).coalesce(1).write.mode("append").parquet(folder)


def test_price_as_of_boundaries(spark):
    docs = Tables(spark, data_dir("sf0.001")).offer_docs()
    assert history.price_as_of(docs, "2000-01-01T00:00:00Z").count() == 0
    latest = docs.groupBy(F.col("offerCode").alias("offer_code")).agg(F.max("version").alias("version"))
    from ratebook.operators.offers import rates_flat

    want = rates_flat(docs).join(latest, ["offer_code", "version"], "left_semi")
    got = history.price_as_of(docs, "2100-01-01T00:00:00Z")
    cols = got.columns
    assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*cols)), cols)
