"""Analyses on small made-up price lists, with expected rows worked out by hand."""

from decimal import Decimal

import pytest

from ratebook.plans import history, instances, meters
from tests import builders as b

V1, V2, V3 = "20260101000000", "20260201000000", "20260301000000"
UNITS = {"P1": "GB-Mo", "P2": "GB-month", "P3": None}


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def terms(offer, version, prices, units=UNITS, effective="2026-01-01T00:00:00Z"):
    return b.term_shard(offer, version, "OnDemand", {
        sku: [b.term(sku, "T", [b.dim(f"{sku}.T.R", held, unit=units.get(sku, "Hrs"))], effective=effective)]
        for sku, held in prices.items()
    })


@pytest.fixture(scope="module")
def docs(spark):
    """P1 stays, P2 is missing from the second version, P3 is only in it; the last
    version still has a price for P3, and its products are delivered twice."""
    last = b.product_shard("MadeUp", V3, [b.product("P1", "Compute", a="1", b="y"), b.product("P2", "Compute", a="1")])
    return b.docs_df(spark, [
        b.product_shard("MadeUp", V1, [b.product("P1", "Compute", a="1"), b.product("P2", "Compute", a="1", b="x")]),
        terms("MadeUp", V1, {"P1": {"USD": "1.0"}, "P2": {"USD": "2.0"}}),
        b.product_shard("MadeUp", V2, [b.product("P1", "Compute", a="1"), b.product("P3", "Comp ute", c="")]),
        terms("MadeUp", V2, {"P1": {"USD": "1.5"}, "P3": {"USD": "0"}}),
        last, last,
        terms("MadeUp", V3, {"P1": {"USD": "1.5"}, "P2": {"USD": "3.0"}, "P3": {"USD": "1.0"}}),
    ]).cache()


def test_price_changes_compare_neighbouring_versions_only(docs):
    found = rows(history.price_changes_between_versions(docs), "rate_code", "previous_version", "version", "old_price", "new_price", "change_ratio")
    assert found == {
        ("P1.T.R", V1, V2, Decimal("1"), Decimal("1.5"), 1.5),
        ("P3.T.R", V2, V3, Decimal("0"), Decimal("1"), None),
    }


def test_lifecycle_of_skus(docs):
    found = rows(history.sku_lifecycle(docs), "sku", "first_version", "last_version", "versions_present", "has_gap", "retired")
    assert found == {("P1", V1, V3, 3, False, False), ("P2", V1, V3, 2, True, False), ("P3", V2, V2, 1, False, True)}


def test_churn_per_version(docs):
    found = rows(history.version_sku_churn(docs), "version", "skus", "added", "removed", "kept", "price_changes")
    assert found == {(V1, 2, 2, 0, 0, 0), (V2, 2, 1, 1, 1, 1), (V3, 2, 1, 1, 1, 1)}


def test_trend_between_first_and_latest_version(docs):
    found = rows(history.family_price_trend(docs), "product_family", "currency", "first_version", "latest_version", "rate_keys", "changed", "avg_ratio")
    assert found == {("Compute", "USD", V1, V3, 2, 2, 1.5)}


def test_attributes_that_come_and_go(docs):
    found = rows(history.attribute_schema_drift(docs), "product_family", "version", "attribute", "change", "products")
    assert found == {
        ("Compute", V2, "b", "removed", 1), ("Comp ute", V2, "c", "added", 1),
        ("Compute", V3, "b", "added", 1), ("Comp ute", V3, "c", "removed", 1),
    }


@pytest.fixture(scope="module")
def machines(spark):
    """Types x, y and z in two places; w runs another system and an old version was cheaper."""
    listed = [
        ("A", "x", "L1", "Linux", "1", "2", "1,024 GiB"), ("B", "x", "L2", "Linux", "2", "2", "8 GiB"),
        ("C", "y", "L1", "Linux", "4", "NA", "8 GiB"), ("D", "y", "L2", "Linux", "4", "4", "NA"),
        ("E", "z", "L2", "Linux", "4", "4", "8 GiB"), ("F", "w", "L1", "Windows", "0.1", "1", "1 GiB"),
    ]
    shards = []
    for version, factor in ((V1, Decimal("0.5")), (V2, Decimal(1))):
        shards.append(b.product_shard("AmazonEC2", version, [
            b.product(sku, "Compute Instance", instanceType=kind, location=place, operatingSystem=system, tenancy="Shared",
                      preInstalledSw="NA", capacitystatus="Used", vcpu=vcpu, memory=memory)
            for sku, kind, place, system, _, vcpu, memory in listed
        ]))
        shards.append(terms("AmazonEC2", version, {m[0]: {"USD": str(Decimal(m[4]) * factor)} for m in listed}))
    return b.docs_df(spark, shards).cache()


def test_cheapest_location(machines):
    found = rows(instances.cheapest_location_per_instance_type(machines), "instance_type", "cheapest_location", "min_price", "max_price", "locations")
    assert found == {("x", "L1", 1, 2, 2), ("y", "L1", 4, 4, 2), ("z", "L2", 4, 4, 1)}


def test_most_expensive_types_with_ties(machines):
    found = rows(instances.top_instance_types_per_location(machines, k=2), "location", "rank", "instance_type", "price")
    assert found == {("L1", 1, "y", 4), ("L1", 2, "x", 1), ("L2", 1, "y", 4), ("L2", 2, "z", 4)}


def test_location_index_is_a_geometric_mean(machines):
    found = {r.location: r for r in instances.location_price_index(machines).collect()}
    assert found.keys() == {"L1", "L2"}
    assert (found["L1"].instance_types, found["L1"].price_index, found["L1"].cheapest_share) == (2, 1.0, 1.0)
    assert found["L2"].instance_types == 3
    assert found["L2"].price_index == pytest.approx(2 ** (1 / 3))
    assert found["L2"].cheapest_share == pytest.approx(2 / 3)


def test_price_per_core_and_memory(machines):
    found = rows(instances.price_per_vcpu_memory(machines), "sku", "version", "vcpu", "memory_gib", "price_per_vcpu", "price_per_gib")
    assert {r for r in found if r[0] in "ACD"} == {
        ("A", V2, 2, 1024.0, 0.5, 1 / 1024), ("C", V2, None, 8.0, None, 0.5), ("D", V2, 4, None, 1.0, None),
    }
    assert len(found) == 6


@pytest.fixture(scope="module")
def cards(spark):
    vm = "Virtual Machines"
    return b.cards_df(spark, [b.card([
        b.meter("1", "D1", vm, {"0": 2}, region="R1"), b.meter("2", "D1", vm, {"0": 1}, region="R3"),
        b.meter("3", "D1", vm, {"0": 1}, region="R2"), b.meter("4", "D1", vm, {"0": "0.5"}, region="R0", status="Deprecated"),
        b.meter("5", "D1 Spot", vm, {"0": "0.5"}, region="R1"), b.meter("6", "D9 Spot", vm, {"0": "0.5"}, region="R1"),
        b.meter("7", "made-up meter", None, {"100": 3}, region=""),
    ])]).cache()


def test_cheapest_region_and_variant_discount(cards):
    cheapest = rows(meters.azure_vm_cheapest_region(cards), "meter_name", "cheapest_region", "min_rate", "max_rate", "regions")
    assert {r for r in cheapest if r[0] == "D1"} == {("D1", "R2", 1, 2, 3)}
    assert len(cheapest) == 3
    discount = rows(meters.azure_vm_variant_discount(cards), "meter_region", "base_name", "variant", "variant_rate", "regular_rate", "discount")
    assert discount == {("R1", "D1", "Spot", Decimal("0.5"), 2, 0.75)}


def test_meter_profile(cards):
    found = rows(meters.meter_catalog_profile(cards), "meter_category", "meter_status", "meters", "names", "regions", "without_base_rate", "zero_rate", "max_rate")
    assert found == {
        ("Virtual Machines", "Active", 5, 3, 3, 0, 0, 2), ("Virtual Machines", "Deprecated", 1, 1, 1, 0, 0, Decimal("0.5")),
        (None, "Active", 1, 1, 0, 1, 0, None),
    }
