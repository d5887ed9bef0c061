"""Analyses of Azure meters: cheapest regions, Spot and Low Priority
discounts, repeated meters and per-category profiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.meters import meters_explode, meters_flat
from ratebook.plans.catalogs import azure_compute_rows

# Name suffixes of discounted VM variants, as (suffix, variant label).
VM_VARIANTS = ((" Spot", "Spot"), (" Low Priority", "Low Priority"))


def hourly_vm_rows(cards: DataFrame) -> DataFrame:
    """Active VM meters priced by the hour in USD in a named region."""
    return azure_compute_rows(cards).where(
        (F.col("currency") == "USD")
        & (F.col("meter_status") == "Active")
        & (F.col("unit") == "1 Hour")
        & F.col("meter_region").isNotNull()
        & (F.col("meter_region") != "")
        & (F.col("price_per_unit") > 0)
    )


def is_regular(meter_name: Column) -> Column:
    """Whether a VM runs until it is stopped; Spot and Low Priority ones may not."""
    return ~reduce(or_, (meter_name.endswith(suffix) for suffix, _ in VM_VARIANTS))


def azure_vm_cheapest_region(cards: DataFrame) -> DataFrame:
    """For each VM meter name, the cheapest region by hourly base rate (USD,
    active meters) and how many regions offer it."""
    return hourly_vm_rows(cards).groupBy("meter_name").agg(
        F.min_by("meter_region", F.struct("price_per_unit", "meter_region")).alias(
            "cheapest_region"
        ),
        F.min("price_per_unit").alias("min_rate"),
        F.max("price_per_unit").alias("max_rate"),
        F.count_distinct("meter_region").alias("regions"),
    )


def azure_vm_variant_discount(cards: DataFrame) -> DataFrame:
    """How much cheaper Spot and Low Priority meters are than the regular meter
    of the same size, region, currency and unit."""
    rows = azure_compute_rows(cards).where(
        (F.col("meter_status") == "Active")
        & F.col("meter_region").isNotNull()
        & (F.col("price_per_unit") > 0)
    )
    name = F.col("meter_name")
    variant = F.lit(None).cast("string")
    base = name
    for suffix, label in reversed(VM_VARIANTS):
        matches = name.endswith(suffix)
        variant = F.when(matches, F.lit(label)).otherwise(variant)
        base = F.when(matches, F.expr(f"left(meter_name, length(meter_name) - {len(suffix)})")).otherwise(base)
    tagged = rows.withColumns({"variant": variant, "base_name": base})
    key = ["currency", "meter_region", "base_name", "unit"]
    variants = (
        tagged.where(F.col("variant").isNotNull())
        .groupBy(*key, "variant")
        .agg(F.min("price_per_unit").alias("variant_rate"))
    )
    regular = (
        tagged.where(F.col("variant").isNull())
        .groupBy(*key)
        .agg(F.min("price_per_unit").alias("regular_rate"))
    )
    joined = variants.join(regular, key)
    return joined.select(
        "currency", "meter_region", "base_name", "variant", "unit", "variant_rate", "regular_rate",
        (
            F.lit(1.0)
            - F.col("variant_rate").cast("double") / F.col("regular_rate").cast("double")
        ).alias("discount"),
    )


def meter_duplicates(cards: DataFrame) -> DataFrame:
    """Meters that occur more than once in a currency (inside a card or across
    re-delivered shards) and whether the copies agree."""
    meters = meters_explode(cards).where(F.col("meter.MeterId").isNotNull())
    rates = F.array_sort(F.map_entries(F.col("meter.MeterRates")))
    fingerprint = F.sha2(
        F.to_json(
            F.struct(
                F.col("meter").dropFields("MeterRates").alias("fields"), rates.alias("rates")
            )
        ),
        256,
    )
    return (
        meters.select("currency", F.col("meter.MeterId").alias("meter_id"), fingerprint.alias("fp"))
        .groupBy("currency", "meter_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("fp").alias("variants"))
        .where(F.col("occurrences") > 1)
        .withColumn("agree", F.col("variants") == 1)
    )


def meter_catalog_profile(cards: DataFrame) -> DataFrame:
    """Meters per currency, category and status: counts, names, regions, and
    meters without a base rate."""
    meters = meters_flat(cards)
    region = F.when(F.col("meter_region") != "", F.col("meter_region"))
    return meters.groupBy("currency", "meter_category", "meter_status").agg(
        F.count(F.lit(1)).alias("meters"),
        F.count_distinct("meter_name").alias("names"),
        F.count_distinct(region).alias("regions"),
        F.count(F.when(F.col("price_per_unit").isNull(), 1)).alias("without_base_rate"),
        F.count(F.when(F.col("price_per_unit") == 0, 1)).alias("zero_rate"),
        F.max("price_per_unit").alias("max_rate"),
    )

