"""Costs of the intake sheet on made-up price lists, worked out by hand, and
the location plan against a plain greedy loop."""

from collections import Counter
from decimal import Decimal

import pytest

from ratebook.plans.budget import intake_cost_by_release, intake_database_cost, intake_location_plan
from ratebook.plans.instances import linux_base_rows, tiered_usage_cost
from ratebook.plans.meters import hourly_vm_rows
from ratebook.sources.tables import Tables
from tests.builders import dim, docs_df, intake_df, product, product_shard, term, term_shard
from tests.compare import data_dir

V1, V2, V3 = "20260101000000", "20260201000000", "20260301000000"


def instances(version, prices):
    """EC2 machines with one price each, in USD unless another currency is named."""
    products = [product(sku, "Compute Instance", instanceType=kind) for sku, kind, *_ in prices]
    terms = {sku: [term(sku, "T", [dim(f"{sku}.T.R", {(*more, "USD")[0]: price})])] for sku, _, price, *more in prices}
    return [product_shard("AmazonEC2", version, products), term_shard("AmazonEC2", version, "OnDemand", terms)]


def test_cost_under_each_price_list(spark):
    docs = docs_df(spark, [
        *instances(V1, [("A", "a.small", "0.10"), ("A2", "a.small", "0.20"), ("B", "b.big", "1")]),
        *instances(V2, [("A", "a.small", "0.15"), ("C", "c.new", "2"), ("F", "free", "0")]),
        *instances(V3, [("D", "a.small", "7", "CNY")]),
    ])
    intake = intake_df(spark, [{"sku_aws": s} for s in ("a.small", "a.small", "a.small", "b.big", "c.new", "A.SMALL", "free", None)])
    found = {r.version: tuple(r[1:]) for r in intake_cost_by_release(intake, docs).collect()}
    year = Decimal(8760)
    assert found == {
        V1: (None, 4, year * Decimal("1.3"), None, None, None),
        V2: (V1, 4, year * Decimal("2.45"), 1, 1, year * Decimal("0.15")),
        V3: (V2, 0, 0, 0, 4, 0),
    }


def test_database_cost_per_engine(spark):
    kinds = {"P": ("db.s", "Postgres", "0.5"), "P2": ("db.s", "Postgres", "0.4"), "N": ("db.s", None, "0.1"), "O": ("db.l", "Other", "3")}
    products = [
        product(sku, "Database Instance", instanceType=kind, deploymentOption="Single", **({"databaseEngine": engine} if engine else {}))
        for sku, (kind, engine, _) in kinds.items()
    ]
    terms = {sku: [term(sku, "T", [dim(f"{sku}.T.R", {"USD": price})])] for sku, (_, _, price) in kinds.items()}

    def lease(sku, length, hourly, upfront):
        dims = [dim(f"{sku}.{length}.H", {"USD": hourly}), dim(f"{sku}.{length}.Q", {"USD": upfront}, unit="Quantity")]
        return term(sku, length, dims, {"LeaseContractLength": length})

    reserved = {"P": [lease("P", "1yr", "0.2", "876"), lease("P", "3yr", "0.1", "0")], "P2": [lease("P2", "1yr", "0.35", "0")]}
    docs = docs_df(spark, [
        product_shard("AmazonRDS", V1, products), term_shard("AmazonRDS", V1, "OnDemand", terms), term_shard("AmazonRDS", V1, "Reserved", reserved),
    ])
    intake = intake_df(spark, [{"aws_database_instance": s} for s in ("db.s", "db.s", "db.none", None)])
    found = {tuple(r[:3]): tuple(r[3:]) for r in intake_database_cost(intake, docs).collect()}
    assert found == {
        ("db.s", "Postgres", "Single"): (2, Decimal(3504), pytest.approx(0.3 * 8760), pytest.approx(876)),
        ("db.s", None, "Single"): (2, Decimal(876), None, None),
        ("db.none", None, None): (1, None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_plan_equals_a_plain_greedy_loop(spark, folder):
    t = Tables(spark, data_dir(folder))
    intake, docs, cards = t.intake_sheet(), t.offer_docs(), t.rate_cards()
    sources = {
        "AWS": (linux_base_rows(docs).select("location", "instance_type", "price_per_unit"), "sku_aws"),
        "Azure": (hourly_vm_rows(cards).select("meter_region", "meter_name", "price_per_unit"), "sku_azure"),
    }
    expected = []
    for vendor, (offered, column) in sources.items():
        prices = {}
        for location, name, price in offered.collect():
            prices.setdefault(location, {})
            prices[location][name] = min(price, prices[location].get(name, price))
        offers = {name for names in prices.values() for name in names}
        asked, step = Counter(r[0] for r in intake.select(column).collect() if r[0] in offers), 0
        while asked:
            def gain(location):
                own = [n for n in asked if n in prices[location]]
                return -sum(asked[n] for n in own), sum((asked[n] * prices[location][n] * 8760 for n in own), Decimal(0)), location
            rows, cost, location = min(map(gain, prices))
            asked = Counter({n: c for n, c in asked.items() if n not in prices[location]})
            step += 1
            expected.append((vendor, step, location, -rows, cost, asked.total()))
    found = sorted(tuple(r) for r in intake_location_plan(intake, docs, cards).collect())
    assert found == expected and len(found) > 3


def test_usage_cost_of_very_high_prices_is_exact(spark):
    rates = [dim("S.T.1", {"USD": "9876543210.0123456789"}, unit="GB", end="10"), dim("S.T.2", {"USD": "0.0000000001"}, unit="GB", begin="10")]
    docs = docs_df(spark, [product_shard("AmazonS3", V1, [product("S", "Storage")]), term_shard("AmazonS3", V1, "OnDemand", {"S": [term("S", "T", rates)]})])
    [row] = tiered_usage_cost(docs, 100000).collect()
    assert row.cost == Decimal("98765432100.1234567890") + Decimal("0.0000099990")
