"""Vendor comparisons on a few made-up machines, with results worked out by hand."""

from decimal import Decimal

import pytest

from ratebook.plans.compare import azure_aws_sku_matching, region_price_comparison
from ratebook.plans.instances import reserved_coverage_by_intake
from tests.builders import card, cards_df, dim, docs_df, intake_df, meter, product, product_shard, term, term_shard

VERSION = "20260110000000"


@pytest.fixture(scope="module")
def docs(spark):
    """a.small in two locations, b.big (same size, dearer) in one."""
    machines = {"A1": ("a.small", "East", "0.10"), "A2": ("a.small", "West", "0.30"), "B1": ("b.big", "East", "0.90")}
    products = [
        product(
            sku, "Compute Instance", instanceType=kind, location=location, vcpu="2", memory="4 GiB",
            operatingSystem="Linux", tenancy="Shared", preInstalledSw="NA", capacitystatus="Used",
        )
        for sku, (kind, location, _) in machines.items()
    ]
    terms = {sku: [term(sku, "T", [dim(f"{sku}.T.R", {"USD": price})])] for sku, (_, _, price) in machines.items()}
    lease = {"LeaseContractLength": "1yr", "OfferingClass": "standard", "PurchaseOption": "Partial Upfront"}
    dims = [dim("A2.L.H", {"USD": "0.05"}), dim("A2.L.Q", {"USD": "87.60"}, unit="Quantity")]
    reserved = {"A1": [term("A1", "L", [dim("A1.L.H", {"USD": "0.08"})], lease)], "A2": [term("A2", "L", dims, lease)]}
    return docs_df(spark, [
        product_shard("AmazonEC2", VERSION, products), term_shard("AmazonEC2", VERSION, "OnDemand", terms),
        term_shard("AmazonEC2", VERSION, "Reserved", reserved), term_shard("AmazonEC2", VERSION, "Reserved", reserved),
    ])


@pytest.fixture(scope="module")
def cards(spark):
    def vm(number, name, price, region, sub="D Series"):
        return meter(f"m{number}", name, "Virtual Machines", {"0": price}, region=region, sub=sub)

    return cards_df(spark, [card([
        vm(1, "D2 v3", "0.20", "East Side"), vm(2, "D2 v3", "0.05", "East Side", "D Series Windows"),
        vm(3, "D2 v3", "0.04", "East Side", None), vm(4, "D2 v3", "0.30", "West Side"),
        vm(5, "D2 v3 Spot", "0.01", "East Side"), vm(6, "D2 v3 Low Priority", "0.02", "East Side"), vm(7, "E2 v3", "0.80", "West Side"),
    ])])


def test_prices_in_matching_regions(spark, docs, cards):
    places = spark.createDataFrame(
        [("East", "East Side"), ("West", "West Side"), ("North", "East Side"), ("South", None), ("Nowhere", "No Side")],
        "aws_location string, azure_region string",
    )
    intake = intake_df(spark, [
        {"sku_azure": "D2 v3", "sku_aws": "a.small"}, {"sku_azure": "D2 v3", "sku_aws": "a.small"},
        {"sku_azure": "D2 v3 Spot", "sku_aws": "b.big"}, {"sku_azure": None, "sku_aws": "a.small"}, {"sku_azure": "d2 v3", "sku_aws": "A.SMALL"},
    ])
    found = {tuple(r[k] for k in ("aws_location", "azure_region", "sku_azure", "sku_aws")): tuple(r[4:]) for r in region_price_comparison(intake, docs, cards, places).collect()}
    money = Decimal
    assert found == {
        ("East", "East Side", "D2 v3", "a.small"): (money("0.10"), money("0.20"), money("-0.10"), "AWS"),
        ("West", "West Side", "D2 v3", "a.small"): (money("0.30"), money("0.30"), money("0"), "tie"),
        ("North", "East Side", "D2 v3", "a.small"): (None, money("0.20"), None, None),
        ("East", "East Side", "D2 v3 Spot", "b.big"): (money("0.90"), None, None, None),
    }


def test_regular_machines_match_the_nearest_price(docs, cards):
    found = {r.azure_meter_name: r.aws_instance_type for r in azure_aws_sku_matching(docs, cards).collect()}
    assert found == {"D2 v3": "a.small", "E2 v3": "b.big"}


def test_reservations_cover_the_intake_sheet(spark, docs, cards):
    intake = intake_df(spark, [
        {"infra_disposition": "Rehost", "sku_aws": "a.small", "sku_azure": "E2 v3"},
        {"infra_disposition": "Rehost", "sku_aws": "a.small"}, {"infra_disposition": "Rehost", "sku_aws": "b.big"}, {"sku_aws": None},
    ])
    found = {(r.infra_disposition, r.vendor, r.lease): tuple(r[3:]) for r in reserved_coverage_by_intake(intake, docs, cards).collect()}
    one_year = 0.80 * 8760 / 1.666667
    assert found == {
        ("Rehost", "AWS", "1yr"): (3, 2, pytest.approx(2 * (0.05 * 8760 + 87.60))),  # hourly part and upfront fee
        ("Rehost", "AWS", "3yr"): (3, 0, 0.0),
        ("Rehost", "Azure", "1yr"): (3, 1, pytest.approx(one_year)),
        ("Rehost", "Azure", "3yr"): (3, 1, pytest.approx(one_year / 1.5)),
        **{(None, vendor, lease): (1, 0, 0.0) for vendor in ("AWS", "Azure") for lease in ("1yr", "3yr")},
    }
