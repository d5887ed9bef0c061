"""Ready-to-run jobs: each takes a session and a data folder and returns the
result as a DataFrame.

A data folder holds the input tables as Parquet (``offer_docs``,
``offer_index``, ``rate_cards``, ``intake_sheet``). Jobs only read; the jobs
that write (CSV, JDBC, Parquet, streaming) take their output locations as
arguments, or make a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.audit import Audit
from ratebook.plans import (
    budget,
    catalogs,
    compare,
    exports,
    flat,
    history,
    instances,
    intake,
    meters,
    profiles,
)
from ratebook.session import scratch_folder
from ratebook.sources.files import csv_scan
from ratebook.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- Catalogs -----------------------------------------------------------------

#: Who the jobs name in the audit columns of the catalogs they store.
AUDIT = Audit(created_by="ratebook", updated_by="ratebook", created_on=dt.datetime(2026, 1, 1))


def _published(catalog: DataFrame, name: str) -> DataFrame:
    """The catalog, after storing it with audit columns as CSV in a fresh folder."""
    exports.publish_catalog(catalog, AUDIT, scratch_folder(catalog.sparkSession, name))
    return catalog


def _stored(catalog: DataFrame, name: str) -> DataFrame:
    """The catalog as read back from its CSV folder."""
    path = scratch_folder(catalog.sparkSession, name)
    stamped = exports.publish_catalog(catalog, AUDIT, path)
    return csv_scan(catalog.sparkSession, path, stamped.schema)


def aws_compute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly on-demand price list of EC2 compute instances (8,760 hours a year)."""
    return _published(catalogs.aws_compute_catalog(_t(spark, tables_dir).offer_docs()), "aws-compute-catalog")


def aws_compute_catalog_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The EC2 compute price list with exact family spelling and 365 periods a year."""
    return catalogs.aws_compute_catalog(
        _t(spark, tables_dir).offer_docs(), periods=365, exact_family=True
    )


def aws_block_storage_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-demand price list of EC2 block-storage volumes."""
    return _published(catalogs.aws_block_storage_catalog(_t(spark, tables_dir).offer_docs()), "aws-block-storage-catalog")


def aws_database_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserved and on-demand price list of managed-database products."""
    return _published(catalogs.aws_database_catalog(_t(spark, tables_dir).offer_docs()), "aws-database-catalog")


def aws_object_storage_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered on-demand price list of object storage, requests, transfer and fees."""
    return _published(catalogs.aws_object_storage_catalog(_t(spark, tables_dir).offer_docs()), "aws-object-storage-catalog")


def azure_compute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Azure VM meters with yearly and reservation estimates."""
    return _published(catalogs.azure_compute_catalog(_t(spark, tables_dir).rate_cards()), "azure-compute-catalog")


def azure_compute_catalog_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Azure compute catalog without the category filter: every meter annualised."""
    return catalogs.azure_compute_catalog(_t(spark, tables_dir).rate_cards(), category=None)


def azure_storage_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Azure meter with its base rate."""
    return _published(catalogs.azure_storage_catalog(_t(spark, tables_dir).rate_cards()), "azure-storage-catalog")


def azure_storage_catalog_zipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Azure meters zipped with offer terms, undeduplicated, numbered in no order."""
    return catalogs.azure_storage_catalog_zipped(_t(spark, tables_dir).rate_cards())


# --- Flat tables ----------------------------------------------------------------


def offer_products_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product of every offer document."""
    return flat.offer_products_flat(_t(spark, tables_dir).offer_docs())


def offer_rates_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price entry of every offer document as a typed row."""
    return flat.offer_rates_flat(_t(spark, tables_dir).offer_docs())


def rates_products_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows attached to their products."""
    return flat.rates_with_products(_t(spark, tables_dir).offer_docs())


def meter_rate_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tier of every Azure meter's rate map."""
    return flat.meter_rate_tiers(_t(spark, tables_dir).rate_cards())


def intake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intake sheet's eleven text columns."""
    return flat.intake_load(_t(spark, tables_dir).intake_sheet())


# --- Versions and history ---------------------------------------------------------


def price_changes_between_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that changed from one published version of an offer to the next."""
    return history.price_changes_between_versions(_t(spark, tables_dir).offer_docs())


def rate_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive versions over which a rate kept its price, from a
    stored history that every version is merged into."""
    from ratebook.plans import store

    return store.rebuild_price_history(spark, _t(spark, tables_dir).offer_docs())


def rate_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-price table after merging every version into a stored table."""
    from ratebook.plans import store

    t = _t(spark, tables_dir)
    return store.rebuild_current_prices(spark, t.offer_docs())


def sku_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last version, gaps and retirement of each product SKU."""
    return history.sku_lifecycle(_t(spark, tables_dir).offer_docs())


def version_sku_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs added, removed and kept, and prices changed, per version."""
    return history.version_sku_churn(_t(spark, tables_dir).offer_docs())


def family_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price movement per family between an offer's first and latest versions."""
    return history.family_price_trend(_t(spark, tables_dir).offer_docs())


def price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rate as it stood on 2026-07-01 00:00 UTC."""
    return history.price_as_of(_t(spark, tables_dir).offer_docs())


def attribute_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute names added or removed between consecutive versions."""
    return history.attribute_schema_drift(_t(spark, tables_dir).offer_docs())


def current_version_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows of the version the offer index marks current."""
    t = _t(spark, tables_dir)
    return history.current_version_rates(t.offer_docs(), t.offer_index())


# --- Profiles and checks --------------------------------------------------------------


def offer_document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards, repeats, products, priced SKUs and price rows per offer document."""
    return profiles.offer_document_profile(_t(spark, tables_dir).offer_docs())


def orphan_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs with a product but no price, or prices but no product."""
    return profiles.orphan_skus(_t(spark, tables_dir).offer_docs())


def unit_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pricing unit per offer and family, with spelling variants."""
    docs = _t(spark, tables_dir).offer_docs()
    return profiles.unit_inventory(flat.rates_with_products(docs))


def attribute_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute names per offer and family, with coverage and value counts."""
    return profiles.attribute_key_inventory(_t(spark, tables_dir).offer_docs())


def family_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product families whose names differ only in white space."""
    return profiles.family_spelling_variants(_t(spark, tables_dir).offer_docs())


def future_dated_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms effective after the publication of their document."""
    return profiles.future_dated_terms(_t(spark, tables_dir).offer_docs())


def currency_pair_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-currency prices against US dollar prices."""
    return profiles.currency_pair_ratios(_t(spark, tables_dir).offer_docs())


def index_document_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer index against the documents held."""
    t = _t(spark, tables_dir)
    return profiles.index_document_coverage(t.offer_docs(), t.offer_index())


def offer_index_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full addresses of the current EC2, RDS and S3 offer versions."""
    return profiles.offer_index_resolve(_t(spark, tables_dir).offer_index())


# --- Instance prices ------------------------------------------------------------------


def price_per_vcpu_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current on-demand instance prices per vCPU-hour and GiB-hour."""
    return instances.price_per_vcpu_memory(_t(spark, tables_dir).offer_docs())


def cheapest_location_per_instance_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest location and price spread of each Linux instance type."""
    return instances.cheapest_location_per_instance_type(_t(spark, tables_dir).offer_docs())


def location_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometric price index of each location against the cheapest."""
    return instances.location_price_index(_t(spark, tables_dir).offer_docs())


def top_instance_types_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most expensive Linux instance types per location."""
    return instances.top_instance_types_per_location(_t(spark, tables_dir).offer_docs())


def reserved_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective cost, savings and break-even of reserved terms."""
    return instances.reserved_savings(_t(spark, tables_dir).offer_docs())


def reservation_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest reserved option per location for the sheet's instance types."""
    t = _t(spark, tables_dir)
    return instances.reservation_recommendation(t.offer_docs(), t.intake_sheet())


def rds_engine_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database engine prices relative to the cheapest engine."""
    return instances.rds_engine_premium(_t(spark, tables_dir).offer_docs())


def tiered_usage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of 100,000 GB under each graduated storage or transfer term."""
    return instances.tiered_usage_cost(_t(spark, tables_dir).offer_docs())


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current on-demand prices per offer and family in powers of ten."""
    return instances.price_histogram(_t(spark, tables_dir).offer_docs())


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price percentiles per offer and family."""
    return instances.price_quantiles_approx(_t(spark, tables_dir).offer_docs())


def distinct_skus_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs per offer and location."""
    return instances.distinct_skus_approx(_t(spark, tables_dir).offer_docs())


def price_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-size price model per operating system."""
    return instances.price_model_fit(_t(spark, tables_dir).offer_docs())


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance prices far from the size model's prediction."""
    return instances.price_anomalies(_t(spark, tables_dir).offer_docs())


# --- Azure meters -------------------------------------------------------------------------


def azure_vm_cheapest_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest region of each Azure VM meter name."""
    return meters.azure_vm_cheapest_region(_t(spark, tables_dir).rate_cards())


def azure_vm_variant_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot and Low Priority discounts against regular VM meters."""
    return meters.azure_vm_variant_discount(_t(spark, tables_dir).rate_cards())


def meter_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters repeated within a currency, and whether copies agree."""
    return meters.meter_duplicates(_t(spark, tables_dir).rate_cards())


def meter_catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter counts per currency, category and status."""
    return meters.meter_catalog_profile(_t(spark, tables_dir).rate_cards())


# --- Intake sheet and comparisons ---------------------------------------------------------


def intake_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned intake name pairs with raw row counts."""
    return intake.intake_clean(_t(spark, tables_dir).intake_sheet())


def intake_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-by-column checks of the intake sheet."""
    return intake.intake_profile(_t(spark, tables_dir).intake_sheet())


def intake_unpriced_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake names no price list prices."""
    t = _t(spark, tables_dir)
    return intake.intake_unpriced_skus(t.intake_sheet(), t.offer_docs(), t.rate_cards())


def intake_demand_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake demand per AWS type with its cheapest current price."""
    t = _t(spark, tables_dir)
    return intake.intake_demand_by_type(t.intake_sheet(), t.offer_docs())


def migration_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cost of the sheet per migration strategy and vendor."""
    t = _t(spark, tables_dir)
    return intake.migration_cost_estimate(t.intake_sheet(), t.offer_docs(), t.rate_cards())


def intake_sku_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine names linked through intake rows, as connected components."""
    return intake.intake_sku_components(_t(spark, tables_dir).intake_sheet())


def compare_by_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest yearly price per vendor for each intake name pair."""
    t = _t(spark, tables_dir)
    return compare.compare_by_intake(t.intake_sheet(), t.offer_docs(), t.rate_cards())


def compare_by_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy ordinal-paired comparison of the stored compute catalogs, for
    type a1.2xlarge."""
    t = _t(spark, tables_dir)
    return compare.compare_by_ordinal(
        _stored(catalogs.aws_compute_catalog(t.offer_docs()), "aws-compute-catalog"),
        _stored(catalogs.azure_compute_catalog(t.rate_cards()), "azure-compute-catalog"),
        t.intake_sheet(),
    )


def reserved_coverage_by_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cost of the intake sheet under each vendor's best reservations."""
    t = _t(spark, tables_dir)
    return instances.reserved_coverage_by_intake(t.intake_sheet(), t.offer_docs(), t.rate_cards())


def intake_cost_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly on-demand cost of the intake sheet under each AWS price list."""
    t = _t(spark, tables_dir)
    return budget.intake_cost_by_release(t.intake_sheet(), t.offer_docs())


def intake_database_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cost of the intake sheet's managed databases, per engine."""
    t = _t(spark, tables_dir)
    return budget.intake_database_cost(t.intake_sheet(), t.offer_docs())


def intake_location_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations to host the intake sheet's machines in, in order."""
    t = _t(spark, tables_dir)
    return budget.intake_location_plan(t.intake_sheet(), t.offer_docs(), t.rate_cards())


def region_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly prices of the intake sheet's machine pairs in matching regions."""
    t = _t(spark, tables_dir)
    return compare.region_price_comparison(t.intake_sheet(), t.offer_docs(), t.rate_cards(), t.location_map())


def azure_aws_sku_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed AWS equivalents of Azure VM sizes."""
    t = _t(spark, tables_dir)
    return compare.azure_aws_sku_matching(t.offer_docs(), t.rate_cards())


# --- Publishing ----------------------------------------------------------------------------

# An in-process database for local runs; a cluster passes its own JDBC URL.
LOCAL_JDBC_URL = "jdbc:derby:memory:ratebook;create=true"
LOCAL_JDBC_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def unified_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six catalogs in one schema, written as Parquet partitioned by vendor
    and service into a fresh folder under the checkpoint folder."""
    t = _t(spark, tables_dir)
    out = exports.unified_catalog(t.offer_docs(), t.rate_cards())
    return exports.write_unified_catalog(out, scratch_folder(spark, "unified-catalog"))


def unified_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each vendor's price list per service and currency."""
    t = _t(spark, tables_dir)
    return exports.unified_catalog_summary(exports.unified_catalog(t.offer_docs(), t.rate_cards()))


def catalog_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The database catalog through a CSV round trip."""
    catalog = catalogs.aws_database_catalog(_t(spark, tables_dir).offer_docs())
    back = exports.catalog_csv_export(catalog, scratch_folder(spark, "database-catalog-csv"))
    return back.select(*exports.CSV_EXPORT_COLUMNS)


def catalog_jdbc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block-storage catalog through a JDBC table, read back in 8 slices."""
    catalog = catalogs.aws_block_storage_catalog(_t(spark, tables_dir).offer_docs())
    back = exports.catalog_jdbc_roundtrip(
        catalog, LOCAL_JDBC_URL, "block_storage_catalog", 8, LOCAL_JDBC_PROPERTIES
    )
    return back.select(*exports.JDBC_ROUNDTRIP_COLUMNS)


def catalog_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the compute catalog by price_id."""
    return exports.catalog_preview(_t(spark, tables_dir).offer_docs()).select(*exports.PREVIEW_COLUMNS)


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all six catalogs into CSV folders and database tables."""
    t = _t(spark, tables_dir)
    config = exports.RefreshConfig(
        offer_docs=t.path("offer_docs"),
        rate_cards=t.path("rate_cards"),
        csv_root=scratch_folder(spark, "catalogs-csv"),
        jdbc_url=LOCAL_JDBC_URL,
        jdbc_properties=LOCAL_JDBC_PROPERTIES,
        created_by="ratebook",
        updated_by="ratebook",
        created_on="2026-01-01T00:00:00",
    )
    return exports.catalog_refresh(spark, config)


# --- Streaming -------------------------------------------------------------------------------


def _stream_source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def streaming_offer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the offer shards into a stored current-price table and return it."""
    from ratebook.streaming import ingest

    root = scratch_folder(spark, "offer-ingest")
    shards = ingest.offer_stream(spark, _stream_source(tables_dir, "offer_docs"))
    query = ingest.start_offer_ingest(
        shards, f"{root}/table", f"{root}/checkpoint", available_now=True
    )
    ingest.run_to_end(query)
    from ratebook.plans.store import CurrentPriceStore

    return CurrentPriceStore(spark, f"{root}/table").table()


def streaming_meter_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the rate-card shards into a stored meter table and return it."""
    from ratebook.streaming import ingest

    root = scratch_folder(spark, "meter-ingest")
    cards = ingest.ratecard_stream(spark, _stream_source(tables_dir, "rate_cards"))
    query = ingest.start_meter_ingest(cards, f"{root}/table", f"{root}/checkpoint", available_now=True)
    ingest.run_to_end(query)
    return ingest.MeterStore(spark, f"{root}/table").table()


def streaming_price_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the offer shards through the price-change alerts (threshold 10%),
    drain the stream, and return every alert emitted."""
    from ratebook.streaming import alerts, ingest

    root = scratch_folder(spark, "price-alerts")
    shards = ingest.offer_stream(spark, _stream_source(tables_dir, "offer_docs"))
    query = alerts.start_price_alerts(
        shards, f"{root}/state", f"{root}/checkpoint", available_now=True
    )
    ingest.run_to_end(query)
    return alerts.flush_alerts(spark, f"{root}/state")


# --- Learned groupings ---------------------------------------------------------------------


def instance_type_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size classes of current instance types by vCPU, memory and price."""
    from ratebook.plans import learning

    return learning.instance_type_clusters(_t(spark, tables_dir).offer_docs())


def meter_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category and sub-category of meters that lack them."""
    from ratebook.plans import learning

    return learning.meter_category_classifier(_t(spark, tables_dir).rate_cards())
