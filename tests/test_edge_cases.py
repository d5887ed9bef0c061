"""Edge cases of the flattening, catalog and comparison rules on small made-up
documents."""

from decimal import Decimal

import pytest

from ratebook.operators.offers import rates_flat
from ratebook.plans import catalogs, compare
from tests.builders import (
    card,
    cards_df,
    dim,
    docs_df,
    intake_df,
    meter,
    product,
    product_shard,
    term,
    term_shard,
)

V1 = "20260101000000"
V2 = "20260201000000"


def ec2(spark, products, terms_by_sku, version=V1, term_type="OnDemand", extra=()):
    shards = [
        product_shard("AmazonEC2", version, products),
        term_shard("AmazonEC2", version, term_type, terms_by_sku),
        *extra,
    ]
    return docs_df(spark, shards)


def test_terms_tiers_and_currencies_multiply(spark):
    dims = [dim(f"SKU1.T.R{i}", {"USD": "0.1", "CNY": "0.7"}) for i in range(3)]
    terms = {"SKU1": [term("SKU1", "A", dims), term("SKU1", "B", dims)]}
    docs = ec2(spark, [product("SKU1", "Compute Instance")], terms)
    assert rates_flat(docs).count() == 12


def test_empty_dimensions_or_prices_give_no_rows(spark):
    terms = {
        "SKU1": [
            term("SKU1", "A", []),
            term("SKU1", "B", [dim("SKU1.B.R", {})]),
        ]
    }
    docs = ec2(spark, [product("SKU1", "Compute Instance")], terms)
    assert rates_flat(docs).count() == 0


def test_missing_reserved_key_gives_on_demand_rows_only(spark):
    shards = [
        product_shard("AmazonRDS", V1, [product("DB1", "Database Instance", databaseEngine="MySQL")]),
        term_shard("AmazonRDS", V1, "OnDemand", {"DB1": [term("DB1", "A", [dim("DB1.A.R", {"USD": "1"})])]}),
    ]
    out = catalogs.aws_database_catalog(docs_df(spark, shards)).collect()
    assert [r.term_type for r in out] == ["OnDemand"]
    assert out[0].lease_contract_length is None


def test_missing_attribute_and_empty_term_attributes_keep_the_row(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance", instanceType="m1.small")],
        {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "0.5"})])]},
    )
    row = catalogs.aws_compute_catalog(docs).collect()[0]
    assert row.instance_type == "m1.small"
    assert row.location is None and row.tenancy is None
    assert row.lease_contract_length is None
    assert row.term_type == "OnDemand"


def test_unpriced_products_and_orphan_terms_drop_out_without_id_gaps(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance"), product("SKU2", "Compute Instance"),
         product("SKU3", "Compute Instance")],
        {
            "SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "1"})])],
            "SKU3": [term("SKU3", "A", [dim("SKU3.A.R", {"USD": "3"})])],
            "ORPHAN": [term("ORPHAN", "A", [dim("ORPHAN.A.R", {"USD": "9"})])],
        },
    )
    out = sorted((r.price_id, r.sku) for r in catalogs.aws_compute_catalog(docs).collect())
    assert out == [(1, "SKU1"), (2, "SKU3")]


def test_rates_join_only_their_own_version(spark):
    shards = [
        product_shard("AmazonEC2", V1, [product("SKU1", "Compute Instance", location="Old Town")]),
        product_shard("AmazonEC2", V2, [product("SKU1", "Compute Instance", location="New Town")]),
        term_shard("AmazonEC2", V1, "OnDemand", {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "1"})])]}),
        term_shard("AmazonEC2", V2, "OnDemand", {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "2"})])]}),
    ]
    out = {(r.version, r.location, str(r.price_per_unit)) for r in catalogs.aws_compute_catalog(docs_df(spark, shards)).collect()}
    assert out == {(V1, "Old Town", "1.0000000000"), (V2, "New Town", "2.0000000000")}


def test_both_bare_metal_spellings(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance (bare metal)"), product("SKU2", "Compute Instance(bare metal)")],
        {
            "SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "1"})])],
            "SKU2": [term("SKU2", "A", [dim("SKU2.A.R", {"USD": "1"})])],
        },
    )
    assert catalogs.aws_compute_catalog(docs).count() == 2
    assert catalogs.aws_compute_catalog(docs, exact_family=True).count() == 1


def test_open_ended_tier_is_null(spark):
    shards = [
        product_shard("AmazonS3", V1, [product("S1", "Storage")]),
        term_shard("AmazonS3", V1, "OnDemand", {"S1": [term("S1", "A", [
            dim("S1.A.R1", {"USD": "0.023"}, unit="GB-Mo", begin="0", end="51200"),
            dim("S1.A.R2", {"USD": "0.022"}, unit="GB-Mo", begin="51200", end="Inf"),
        ])]}),
    ]
    rows = {r.rate_code: r for r in catalogs.aws_object_storage_catalog(docs_df(spark, shards)).collect()}
    assert rows["S1.A.R1"].end_range == Decimal("51200")
    assert rows["S1.A.R2"].end_range is None
    assert [r.price_id for r in sorted(rows.values(), key=lambda r: r.rate_code)] == [1, 2]


def test_yearly_and_reservation_arithmetic(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance")],
        {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "0.096"})])]},
    )
    assert catalogs.aws_compute_catalog(docs).collect()[0].yearly_price == Decimal("840.96")
    assert catalogs.aws_compute_catalog(docs, periods=365).collect()[0].yearly_price == Decimal("35.04")
    cards = cards_df(spark, [card([meter("m-1", "D2 v3", "Virtual Machines", {"0": "0.096"})])])
    row = catalogs.azure_compute_catalog(cards).collect()[0]
    assert row.yearly_price == Decimal("840.96")
    assert row.one_year_reservation == pytest.approx(504.575899, abs=1e-6)
    assert row.three_year_reservation == pytest.approx(336.383933, abs=1e-6)


def test_non_numeric_price_fails_the_job(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance")],
        {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "about one dollar"})])]},
    )
    with pytest.raises(Exception):
        catalogs.aws_compute_catalog(docs).collect()


def test_truncated_json_document_fails_the_scan(spark, tmp_path):
    from ratebook.sources.tables import offer_scan

    path = tmp_path / "offer.json"
    # A made-up document cut off in the middle.
    path.write_text('{"offerCode": "AmazonEC2", "version": "1", "products": {"SKU1": {"sku": "SK')
    with pytest.raises(Exception):
        offer_scan(spark, str(path), fmt="json").collect()


def test_category_filter_and_storage_catalog(spark):
    cards = cards_df(spark, [card([
        meter("m-vm", "D2 v3", "Virtual Machines", {"0": "0.1"}),
        meter("m-st", "LRS Data Stored", "Storage", {"0": "0.02", "1024": "0.01"}, unit="1 GB/Month"),
    ])])
    assert catalogs.azure_compute_catalog(cards).count() == 1
    assert catalogs.azure_storage_catalog(cards).count() == 2
    assert catalogs.azure_compute_catalog(cards, category=None).count() == 2
    prices = {r.meter_id: r.price_per_unit for r in catalogs.azure_storage_catalog(cards).collect()}
    assert prices["m-st"] == Decimal("0.02")


def test_meter_without_base_tier_keeps_row_with_null_prices(spark):
    cards = cards_df(spark, [card([meter("m-1", "Egress", "Virtual Machines", {"5": "0.08"})])])
    row = catalogs.azure_compute_catalog(cards).collect()[0]
    assert row.price_per_unit is None and row.yearly_price is None
    assert row.one_year_reservation is None


def test_zipping_with_offer_terms(spark):
    one = [meter("m-1", "D2 v3", "Virtual Machines", {"0": "0.1"})]
    three_terms = cards_df(spark, [card(one, offer_terms=["{}", "{}", "{}"])])
    assert catalogs.azure_storage_catalog(three_terms).count() == 1
    zipped = catalogs.azure_storage_catalog_zipped(three_terms).collect()
    assert len(zipped) == 3 and sorted(r.price_id for r in zipped) == [1, 2, 3]
    assert sum(r.meter_id is None for r in zipped) == 2
    no_terms = cards_df(spark, [card(one, offer_terms=None)])
    assert catalogs.azure_storage_catalog(no_terms).count() == 1
    assert catalogs.azure_storage_catalog_zipped(no_terms).count() == 0


def test_ordinal_comparison_counts_both_sides_and_repeats(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance", instanceType="a1.2xlarge")],
        {"SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "0.1"})])]},
    )
    cards = cards_df(spark, [card([meter("m-1", "D2 v3", "Virtual Machines", {"0": "0.2"})])])
    intake = intake_df(spark, [
        {"sku_azure": "D2 v3", "sku_aws": "a1.2xlarge"},
        {"sku_azure": None, "sku_aws": "a1.2xlarge"},
        {"sku_azure": None, "sku_aws": "a1.2xlarge"},
        {"sku_azure": "d2 v3", "sku_aws": None},
    ])
    out = compare.compare_by_ordinal(
        catalogs.aws_compute_catalog(docs), catalogs.azure_compute_catalog(cards), intake
    ).collect()
    # The first row matches both sides; the repeated rows match twice; case counts.
    assert len(out) == 4


def test_comparison_by_intake_picks_cheaper_vendor(spark):
    docs = ec2(
        spark,
        [product("SKU1", "Compute Instance", instanceType="m1.small"),
         product("SKU2", "Compute Instance", instanceType="m1.small")],
        {
            "SKU1": [term("SKU1", "A", [dim("SKU1.A.R", {"USD": "0.10"})])],
            "SKU2": [term("SKU2", "A", [dim("SKU2.A.R", {"USD": "0.05"})])],
        },
    )
    cards = cards_df(spark, [card([meter("m-1", "D2 v3", "Virtual Machines", {"0": "0.2"})])])
    intake = intake_df(spark, [
        {"sku_azure": "D2 v3", "sku_aws": "m1.small"},
        {"sku_azure": "D2 v3", "sku_aws": "m1.small"},
        {"sku_azure": "D9 v9", "sku_aws": "m1.small"},
    ])
    out = {r.sku_azure: r for r in compare.compare_by_intake(intake, docs, cards).collect()}
    assert out["D2 v3"].aws_yearly_price == Decimal("438")
    assert out["D2 v3"].cheaper_vendor == "AWS"
    assert out["D9 v9"].azure_yearly_price is None and out["D9 v9"].cheaper_vendor is None


def test_spreading_a_whole_document_changes_no_rows(spark):
    dims = [dim(f"SKU{i}.T.R", {"USD": f"0.{i}1"}) for i in range(6)]
    terms = {f"SKU{i}": [term(f"SKU{i}", "T", [dims[i]])] for i in range(6)}
    docs = ec2(spark, [product(f"SKU{i}", "Compute Instance") for i in range(6)], terms)
    assert sorted(rates_flat(docs, spread=4).collect()) == sorted(rates_flat(docs).collect())
