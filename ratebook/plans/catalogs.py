"""The six price catalogs: flat, numbered tables built from the feeds.

Four AWS catalogs come from offer documents (compute instances, block-storage
volumes, managed databases, object storage) and two Azure catalogs from rate
cards (virtual machines, all meters). Every AWS row is one (SKU, term, price
dimension, currency); every Azure row one meter in one card currency.

Each catalog is de-duplicated on its natural key, because shards are
re-delivered, and numbered 1..N by ``price_id`` in a fixed order without a
single-partition window (see :mod:`ratebook.operators.ids`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.pricing import (
    HOURS_PER_YEAR,
    one_year_reservation,
    three_year_reservation,
    yearly_price,
)
from ratebook.functions.text import strip_whitespace
from ratebook.operators.ids import row_id_ordered, row_id_unordered
from ratebook.operators.meters import meter_project, meters_explode, meters_flat
from ratebook.operators.offers import products_flat, rates_flat, rates_products_join

RATE_HEAD = ("offer_code", "version", "sku", "term_type", "term_key", "rate_code", "currency")

# Compute families, compared with all white space removed (the feeds spell bare
# metal both with and without a space before the bracket).
COMPUTE_FAMILY_KEYS = ("ComputeInstance", "ComputeInstance(baremetal)")
# The same families spelled exactly as the legacy catalog compares them.
COMPUTE_FAMILIES_EXACT = ("Compute Instance", "Compute Instance(bare metal)")


def compute_family_filter(exact: bool = False) -> Column:
    """Products of the compute-instance families (bare metal included)."""
    family = F.col("product_family")
    if exact:
        return family.isin(list(COMPUTE_FAMILIES_EXACT))
    return strip_whitespace(family).isin(list(COMPUTE_FAMILY_KEYS))


def storage_family_filter() -> Column:
    """Block-storage volumes: the ``Storage`` family of the EC2 offer."""
    return F.col("product_family") == F.lit("Storage")


@dataclass(frozen=True)
class AwsCatalogSpec:
    """What one AWS catalog reads and how it lays out its rows."""

    offer_code: str
    term_types: tuple[str, ...]
    attributes: tuple[tuple[str, str], ...]
    order_by: tuple[str, ...]
    columns: tuple[str, ...]
    family_filter: Callable[[], Column] | None = None


ORDER_BY = ("sku", "version", "term_key", "rate_code", "currency")

COMPUTE = AwsCatalogSpec(
    offer_code="AmazonEC2",
    term_types=("OnDemand",),
    attributes=(
        ("marketoption", "market_option"),
        ("servicecode", "service_code"),
        ("location", "location"),
        ("instanceType", "instance_type"),
        ("tenancy", "tenancy"),
        ("operatingSystem", "operating_system"),
    ),
    order_by=ORDER_BY,
    columns=(
        "price_id", *RATE_HEAD, "effective_date", "lease_contract_length", "offering_class",
        "purchase_option", "price_description", "unit", "price_per_unit", "product_family",
        "market_option", "service_code", "location", "instance_type", "tenancy",
        "operating_system", "yearly_price",
    ),
    family_filter=compute_family_filter,
)

BLOCK_STORAGE = AwsCatalogSpec(
    offer_code="AmazonEC2",
    term_types=("OnDemand",),
    attributes=(
        ("location", "location"),
        ("storageMedia", "storage_media"),
        ("volumeType", "volume_type"),
        ("maxVolumeSize", "max_volume_size"),
        ("maxIopsvolume", "max_iops_volume"),
        ("maxThroughputvolume", "max_throughput_volume"),
        ("maxIopsBurstPerformance", "max_iops_burst_performance"),
        ("volumeApiName", "volume_api_name"),
        ("marketoption", "market_option"),
    ),
    order_by=ORDER_BY,
    columns=(
        "price_id", *RATE_HEAD, "effective_date", "price_description", "unit", "price_per_unit",
        "location", "storage_media", "volume_type", "max_volume_size", "max_iops_volume",
        "max_throughput_volume", "max_iops_burst_performance", "volume_api_name", "market_option",
    ),
    family_filter=storage_family_filter,
)

DATABASE = AwsCatalogSpec(
    offer_code="AmazonRDS",
    term_types=("OnDemand", "Reserved"),
    attributes=(
        ("location", "location"),
        ("instanceType", "instance_type"),
        ("currentGeneration", "current_generation"),
        ("instanceFamily", "instance_family"),
        ("vcpu", "vcpu"),
        ("memory", "memory"),
        ("databaseEngine", "database_engine"),
        ("databaseEdition", "database_edition"),
        ("licenseModel", "license_model"),
        ("deploymentOption", "deployment_option"),
    ),
    order_by=("sku", "version", "term_type", "term_key", "rate_code", "currency"),
    columns=(
        "price_id", *RATE_HEAD, "effective_date", "price_description", "unit", "price_per_unit",
        "lease_contract_length", "offering_class", "purchase_option", "location",
        "instance_type", "current_generation", "instance_family", "vcpu", "memory",
        "database_engine", "database_edition", "license_model", "deployment_option",
    ),
)

OBJECT_STORAGE = AwsCatalogSpec(
    offer_code="AmazonS3",
    term_types=("OnDemand",),
    attributes=(
        ("storageClass", "storage_class"),
        ("volumeType", "volume_type"),
        ("location", "location"),
        ("groupDescription", "group_description"),
        ("feeDescription", "fee_description"),
    ),
    order_by=ORDER_BY,
    columns=(
        "price_id", *RATE_HEAD, "product_family", "price_description", "group_description",
        "fee_description", "effective_date", "begin_range", "end_range", "unit",
        "price_per_unit", "location", "storage_class", "volume_type",
    ),
)


def aws_catalog_rows(
    docs: DataFrame,
    spec: AwsCatalogSpec,
    family_filter: Column | None = None,
    extra_attributes: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Rates of one offer joined to their products, before numbering.

    Both sides are restricted to the offer at the scan, products are filtered
    by family and cut to the needed attributes before any shuffle, and each
    side is de-duplicated on its natural key before the join.
    ``extra_attributes`` lifts more product attributes for analyses.
    """
    if family_filter is None and spec.family_filter is not None:
        family_filter = spec.family_filter()
    rates = rates_flat(docs, offer_codes=[spec.offer_code], term_types=spec.term_types)
    products = products_flat(
        docs,
        offer_codes=[spec.offer_code],
        attributes=(*spec.attributes, *extra_attributes),
        family_filter=family_filter,
    ).drop("product_key")
    return rates_products_join(rates, products)


def compute_catalog_rows(
    docs: DataFrame,
    periods: int = HOURS_PER_YEAR,
    exact_family: bool = False,
    extra_attributes: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """The compute catalog's rows (with yearly price) without ids, for analyses
    that do not need ``price_id`` and so skip the numbering."""
    rows = aws_catalog_rows(
        docs, COMPUTE, compute_family_filter(exact_family), extra_attributes=extra_attributes
    )
    return rows.withColumn("yearly_price", yearly_price(F.col("price_per_unit"), periods))


def database_catalog_rows(docs: DataFrame) -> DataFrame:
    """The database catalog's rows without ids."""
    return aws_catalog_rows(docs, DATABASE)


def azure_compute_rows(cards: DataFrame, category: str | None = "Virtual Machines") -> DataFrame:
    """The Azure compute catalog's rows without ids."""
    meters = meters_flat(cards, category)
    yearly = yearly_price(F.col("price_per_unit"))
    one_year = one_year_reservation(yearly)
    return meters.withColumns(
        {
            "yearly_price": yearly,
            "one_year_reservation": one_year,
            "three_year_reservation": three_year_reservation(one_year),
        }
    )


def latest_catalog_version(
    docs: DataFrame, spec: AwsCatalogSpec, family_filter: Column | None = None
) -> str | None:
    """The greatest version at which the catalog has rows.

    The published versions come from the documents' headers, one value per
    publication; they are tried newest first, and mostly the first one serves,
    so only its sections are unnested.
    """
    from ratebook.operators.offers import products_explode, rates_explode, term_rows

    if family_filter is None and spec.family_filter is not None:
        family_filter = spec.family_filter()
    own = docs.where(F.col("offerCode") == spec.offer_code)
    versions = [r.version for r in own.select("version").distinct().collect()]
    for version in sorted(versions, reverse=True):
        held = own.where(F.col("version") == version)
        products = products_explode(held)
        if family_filter is not None:
            products = products.where(family_filter)
        priced = rates_explode(term_rows(held, [spec.offer_code], spec.term_types)).select("sku")
        if priced.join(products.select("sku"), "sku", "left_semi").limit(1).count():
            return version
    return None


def at_version(docs: DataFrame, version: str | None) -> DataFrame:
    """Documents of one version; the filter reaches the scan."""
    if version is None:
        return docs.limit(0)
    return docs.where(F.col("version") == F.lit(version))


def latest_compute_rows(
    docs: DataFrame, extra_attributes: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Compute-catalog rows at the catalog's greatest version."""
    latest = latest_catalog_version(docs, COMPUTE)
    return compute_catalog_rows(at_version(docs, latest), extra_attributes=extra_attributes)


def latest_database_rows(docs: DataFrame) -> DataFrame:
    """Database-catalog rows at the catalog's greatest version."""
    latest = latest_catalog_version(docs, DATABASE)
    return database_catalog_rows(at_version(docs, latest))


def _finish(rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return row_id_ordered(rows, order_by).select(*columns)


def aws_compute_catalog(
    docs: DataFrame,
    periods: int = HOURS_PER_YEAR,
    exact_family: bool = False,
) -> DataFrame:
    """On-demand EC2 compute-instance prices with a yearly cost.

    ``yearly_price = price_per_unit x periods`` exactly; the default is 8,760
    hours. ``exact_family=True, periods=365`` reproduces the legacy catalog,
    which dropped bare-metal products spelled with a space and multiplied by
    365. The unit stays beside the result because nothing checks it.
    """
    rows = compute_catalog_rows(docs, periods, exact_family)
    return _finish(rows, COMPUTE.order_by, COMPUTE.columns)


def aws_block_storage_catalog(docs: DataFrame) -> DataFrame:
    """On-demand prices of EC2 block-storage volumes per location and volume type."""
    rows = aws_catalog_rows(docs, BLOCK_STORAGE)
    return _finish(rows, BLOCK_STORAGE.order_by, BLOCK_STORAGE.columns)


def aws_database_catalog(docs: DataFrame) -> DataFrame:
    """Reserved and on-demand prices of every managed-database product, with
    lease length, offering class and purchase option (NULL for on-demand)."""
    rows = aws_catalog_rows(docs, DATABASE)
    return _finish(rows, DATABASE.order_by, DATABASE.columns)


def aws_object_storage_catalog(docs: DataFrame) -> DataFrame:
    """Tiered on-demand prices of object storage, requests, transfer and fees,
    with usage ranges (a NULL end is unbounded). Rows come out in price_id
    order, so files written from it keep that order."""
    rows = aws_catalog_rows(docs, OBJECT_STORAGE)
    return _finish(rows, OBJECT_STORAGE.order_by, OBJECT_STORAGE.columns)


AZURE_COLUMNS = (
    "price_id", "currency", "meter_id", "meter_name", "meter_category", "meter_sub_category",
    "meter_region", "meter_status", "unit", "effective_date", "price_per_unit",
)
AZURE_COMPUTE_COLUMNS = (
    *AZURE_COLUMNS, "yearly_price", "one_year_reservation", "three_year_reservation",
)
AZURE_ORDER_BY = ("meter_id", "currency")
VM_CATEGORY = "Virtual Machines"


def azure_compute_catalog(
    cards: DataFrame, category: str | None = VM_CATEGORY
) -> DataFrame:
    """Azure VM meters with base rate, yearly price and reservation estimates.

    ``yearly_price = price_per_unit x 8760`` whatever the unit; the one-year
    reservation is ``yearly / 1.666667`` and the three-year one that over
    ``1.5``, both in double. ``category=None`` reproduces the legacy catalog,
    whose category filter was lost, so every meter is annualised.
    """
    rows = azure_compute_rows(cards, category)
    return _finish(rows, AZURE_ORDER_BY, AZURE_COMPUTE_COLUMNS)


def azure_storage_catalog(
    cards: DataFrame, category: str | None = None
) -> DataFrame:
    """Every Azure meter with its base rate, one row per meter and currency."""
    return _finish(meters_flat(cards, category), AZURE_ORDER_BY, AZURE_COLUMNS)


def azure_storage_catalog_zipped(cards: DataFrame) -> DataFrame:
    """The meter list in its legacy form: meters zipped by position
    with offer terms, nothing de-duplicated, numbered in no set order."""
    rows = meter_project(meters_explode(cards, zip_offer_terms=True))
    return row_id_unordered(rows).select(*AZURE_COLUMNS)
