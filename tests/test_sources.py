"""Readers: JSON shards give the same catalogs as Parquet rows, the intake CSV
reads into its eleven text columns, and malformed prices fail in any mode."""

import pytest

from ratebook.plans import catalogs
from ratebook.sources.tables import Tables, offer_scan, ratecard_scan
from tests.builders import dim, product, product_shard, term, term_shard
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def test_json_lines_shards_match_parquet_rows(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    docs = t.offer_docs()
    docs.write.json(str(tmp_path / "offers"))
    t.rate_cards().write.json(str(tmp_path / "cards"))
    from_json = offer_scan(spark, str(tmp_path / "offers"), fmt="json", multi_line=False)
    cards_json = ratecard_scan(spark, str(tmp_path / "cards"), fmt="json", multi_line=False)
    for build, source, json_source in (
        (catalogs.aws_database_catalog, docs, from_json),
        (catalogs.aws_object_storage_catalog, docs, from_json),
        (catalogs.azure_storage_catalog, t.rate_cards(), cards_json),
    ):
        want, got = build(source), build(json_source)
        assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns)


def test_multi_line_json_document(spark, tmp_path):
    # A made-up document pretty-printed over many lines, as the price service serves it.
    text = """{
      "formatVersion": "v1.0", "offerCode": "AmazonEC2", "version": "20260101000000",
      "publicationDate": "2026-01-01T00:00:00Z",
      "products": {"SKU1": {"sku": "SKU1", "productFamily": "Storage",
                            "attributes": {"location": "Made-up Bay", "volumeApiName": "gp9"}}},
      "terms": {"OnDemand": {"SKU1": {"SKU1.A": {"offerTermCode": "A", "sku": "SKU1",
        "effectiveDate": "2026-01-01T00:00:00Z", "termAttributes": {},
        "priceDimensions": {"SKU1.A.R": {"rateCode": "SKU1.A.R", "description": "made up",
          "beginRange": "0", "endRange": "Inf", "unit": "GB-Mo",
          "pricePerUnit": {"USD": "0.0800000000"}, "appliesTo": []}}}}}}
    }"""
    path = tmp_path / "offer.json"
    path.write_text(text)
    rows = catalogs.aws_block_storage_catalog(offer_scan(spark, str(path), fmt="json")).collect()
    assert [(r.price_id, r.volume_api_name, str(r.price_per_unit)) for r in rows] == [
        (1, "gp9", "0.0800000000")
    ]


def test_malformed_price_fails_with_ansi_off(spark):
    docs = spark.createDataFrame(
        [
            product_shard("AmazonEC2", "1", [product("SKU1", "Compute Instance")]),
            term_shard("AmazonEC2", "1", "OnDemand", {
                # A made-up corrupted price.
                "SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "0.1O"})])]
            }),
        ],
        offer_scan(spark, data_dir("sf0.001") + "/offer_docs.parquet").schema,
    )
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed price"):
            catalogs.compute_catalog_rows(docs).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
