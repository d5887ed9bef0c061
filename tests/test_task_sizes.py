"""What one task holds, and what is stored on the way, stays small."""

import json

import pytest

from ratebook.operators.offers import products_flat, rates_flat
from ratebook.plans import history
from tests.builders import dim, docs_df, product, product_shard, term, term_shard


@pytest.fixture
def docs(spark):
    """Two versions of a made-up offer; prices and one attribute differ."""
    shards = []
    for version, price, name in (("1", "0.5", "vcpu"), ("2", "0.6", "memory")):
        skus = [f"S{i}" for i in range(40)]
        shards.append(product_shard("AmazonEC2", version, [product(s, "Compute Instance", location="Here", **{name: "2"}) for s in skus]))
        shards.append(term_shard("AmazonEC2", version, "OnDemand", {s: [term(s, "T", [dim(f"{s}.T.R", {"USD": price})])] for s in skus}))
    return docs_df(spark, shards)


def partitions(df):
    return df.rdd.getNumPartitions()


def test_flat_rows_keep_the_session_partitions(spark, docs):
    asked = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions(rates_flat(docs)) == partitions(products_flat(docs)) == asked > 1
    assert (rates_flat(docs).count(), products_flat(docs).count()) == (80, 80)


def test_price_changes_keep_the_session_partitions(spark, docs):
    changes = history.price_changes_between_versions(docs)
    assert partitions(changes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert changes.count() == 40


def test_attribute_drift_moves_names_not_values(docs):
    drift = history.attribute_schema_drift(docs.unionByName(docs))  # every shard comes twice
    assert {(r.attribute, r.change, r.version, r.products) for r in drift.collect()} == {
        ("vcpu", "removed", "2", 40), ("memory", "added", "2", 40),
    }
    plan = drift._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan and "first(attributes" not in plan
