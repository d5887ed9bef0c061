"""Approximate and learned results checked against brute force or held-out
data, and plan shapes checked with explain()."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook import jobs
from ratebook.plans import catalogs, instances
from ratebook.sources.tables import Tables
from tests.compare import data_dir


def test_quantiles_within_rank_error(spark):
    docs = Tables(spark, data_dir("sf0.01")).offer_docs()
    got = instances.price_quantiles_approx(docs).collect()
    rows = instances._current_usd_ondemand(docs).where(F.col("price_per_unit") > 0)
    groups = {}
    for r in rows.select("offer_code", "product_family", "price_per_unit").collect():
        groups.setdefault((r.offer_code, r.product_family), []).append(r.price_per_unit)
    assert {(r.offer_code, r.product_family) for r in got} == groups.keys()
    for r in got:
        values = sorted(groups[(r.offer_code, r.product_family)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (q, v)


def test_catalog_plans_push_filters_and_stay_in_the_jvm(spark):
    docs = Tables(spark, data_dir("sf0.01")).offer_docs()
    rows = catalogs.compute_catalog_rows(docs)
    text = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(offerCode), EqualTo(offerCode,AmazonEC2)" in text
    assert "disclaimer" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_dense_ids_move_only_partition_counts_to_one_task(spark):
    catalog = jobs.aws_block_storage_catalog(spark, data_dir("sf0.01"))
    text = catalog._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    for block in text.split("\n\n"):
        if "SinglePartition" in block and "Exchange" in block:
            inputs = block.split("Input [")[1].split("]")[0]
            assert inputs.startswith("2") and "__rb_n" in block, block


def test_components_of_a_long_chain_match_brute_force(spark):
    from tests.builders import intake_df

    from ratebook.plans.intake import intake_sku_components

    # A made-up sheet whose rows chain 40 AWS and 40 Azure names into one path,
    # plus a separate pair and a name without a partner.
    rows = []
    for i in range(40):
        rows.append({"sku_aws": f"t{i:02d}.large", "sku_azure": f"Z{i:02d}"})
        rows.append({"sku_aws": f"t{i + 1:02d}.large", "sku_azure": f"Z{i:02d}"})
    rows += [{"sku_aws": "solo.pair", "sku_azure": "Solo"}, {"sku_aws": "alone.large", "sku_azure": None}]
    out = {(r.vendor, r.sku): (r.component, r.component_size) for r in intake_sku_components(intake_df(spark, rows)).collect()}
    chain = {f"AWS:t{i:02d}.large" for i in range(41)} | {f"Azure:Z{i:02d}" for i in range(40)}
    for node in chain:
        vendor, sku = node.split(":", 1)
        assert out[(vendor, sku)] == (min(chain), len(chain))
    assert out[("Azure", "Solo")] == ("AWS:solo.pair", 2)
    assert out[("AWS", "alone.large")] == ("AWS:alone.large", 1)


def test_cost_of_a_very_large_volume_is_exact(spark):
    from decimal import Decimal

    from ratebook.plans.instances import tiered_usage_cost
    from ratebook.sources.tables import Tables

    docs = Tables(spark, data_dir("sf0.001")).offer_docs()
    small, large = ({r["term_key"]: r["cost"] for r in tiered_usage_cost(docs, u).collect()} for u in ("10000000000", "10000000001.5"))
    slopes = {large[k] - small[k] for k in small}
    assert small and all(0 <= s < 10 for s in slopes) and any(s > 0 for s in slopes)
    assert all(isinstance(s, Decimal) for s in slopes)
