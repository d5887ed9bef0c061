"""Vendor comparisons: the intake-driven comparison fit for cost decisions,
the legacy ordinal pairing kept for continuity, and proposed Azure-to-AWS
machine equivalents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.plans.intake import cheapest_yearly

_MONEY = "decimal(37,10)"


def compare_by_intake(
    intake: DataFrame, docs: DataFrame, cards: DataFrame, currency: str = "USD"
) -> DataFrame:
    """For each distinct (Azure name, AWS name) pair of the intake sheet, each
    vendor's lowest positive yearly price in ``currency``, the difference
    (AWS minus Azure) and the cheaper vendor. Names match exactly; prices are
    compared whatever their units."""
    aws, azure = cheapest_yearly(docs, cards, currency)
    pairs = (
        intake.where(F.col("sku_azure").isNotNull() & F.col("sku_aws").isNotNull())
        .select("sku_azure", "sku_aws")
        .distinct()
    )
    priced = pairs.join(azure, F.col("sku_azure") == F.col("meter_name"), "left").join(
        aws, F.col("sku_aws") == F.col("instance_type"), "left"
    )
    difference = (
        F.col("aws_yearly_price").cast(_MONEY) - F.col("azure_yearly_price").cast(_MONEY)
    ).cast("decimal(38,10)")
    with_diff = priced.withColumn("difference", difference)
    cheaper = (
        F.when(F.col("difference") > 0, F.lit("Azure"))
        .when(F.col("difference") < 0, F.lit("AWS"))
        .when(F.col("difference") == 0, F.lit("tie"))
    )
    return with_diff.select(
        "sku_azure", "sku_aws", "azure_yearly_price", "aws_yearly_price", "difference",
        cheaper.alias("cheaper_vendor"),
    )


DEFAULT_INSTANCE_TYPES = ("a1.2xlarge",)


def compare_by_ordinal(
    aws_catalog: DataFrame,
    azure_catalog: DataFrame,
    intake: DataFrame,
    instance_types: Iterable[str] = DEFAULT_INSTANCE_TYPES,
) -> DataFrame:
    """The legacy four-column comparison, unchanged.

    It pairs the AWS and Azure compute catalogs by ``price_id`` - so unrelated
    products sit side by side - keeps pairs whose AWS type is listed, and
    emits one row per intake row matching the Azure meter name and one per
    intake row matching the AWS type. Both labels come from the intake row.
    Use :func:`compare_by_intake` for decisions.
    """
    aws = instance_type_filter(aws_catalog, instance_types)
    pairs = ordinal_pair_join(azure_catalog, aws)
    rows = intake.select("sku_azure", "sku_aws")
    return matches_union(intake_azure_join(pairs, rows), intake_aws_join(pairs, rows))


_COMPARISON_COLUMNS = ("sku_azure", "azure_yearly_price", "sku_aws", "aws_yearly_price")


def instance_type_filter(catalog: DataFrame, instance_types: Iterable[str]) -> DataFrame:
    """Compute-catalog rows of the listed instance types."""
    return catalog.where(F.col("instance_type").isin(list(instance_types)))


def ordinal_pair_join(azure: DataFrame, aws: DataFrame) -> DataFrame:
    """Azure row n beside AWS row n (equal ``price_id``), keeping each side's
    name and yearly price."""
    return aws.select(
        "price_id", "instance_type", F.col("yearly_price").alias("aws_yearly_price")
    ).join(
        azure.select("price_id", "meter_name", F.col("yearly_price").alias("azure_yearly_price")),
        "price_id",
    )


def intake_azure_join(pairs: DataFrame, intake: DataFrame) -> DataFrame:
    """Pairs matched to intake rows whose Azure name equals the meter name."""
    return pairs.join(intake, F.col("sku_azure") == F.col("meter_name"))


def intake_aws_join(pairs: DataFrame, intake: DataFrame) -> DataFrame:
    """Pairs matched to intake rows whose AWS type equals the instance type."""
    return pairs.join(intake, F.col("sku_aws") == F.col("instance_type"))


def matches_union(azure_matches: DataFrame, aws_matches: DataFrame) -> DataFrame:
    """Both match sets stacked by column name, duplicates kept."""
    return azure_matches.select(*_COMPARISON_COLUMNS).unionByName(
        aws_matches.select(*_COMPARISON_COLUMNS), allowMissingColumns=True
    )


def region_price_comparison(
    intake: DataFrame, docs: DataFrame, cards: DataFrame, places: DataFrame
) -> DataFrame:
    """Hourly Linux prices of each machine pair of the intake sheet in matching
    regions, and the cheaper vendor.

    ``places`` maps ``aws_location`` to ``azure_region``. A pair has a row for
    each place where at least one vendor prices it; a missing price is NULL.
    Each vendor's prices meet pairs and places by equal keys, and the two
    results are then put together, so pairs and places are never multiplied.
    """
    from ratebook.plans.instances import linux_base_rows
    from ratebook.plans.meters import hourly_vm_rows, is_regular

    places = places.where(F.col("azure_region").isNotNull()).select("aws_location", "azure_region").distinct()
    pairs = intake.select("sku_azure", "sku_aws").dropna().distinct()
    aws = (
        linux_base_rows(docs)
        .groupBy(F.col("location").alias("aws_location"), F.col("instance_type").alias("sku_aws"))
        .agg(F.min("price_per_unit").alias("aws_hourly"))
    )
    azure = (
        hourly_vm_rows(cards)
        .where(is_regular(F.col("meter_name")) & ~F.col("meter_sub_category").contains("Windows"))
        .groupBy(F.col("meter_region").alias("azure_region"), F.col("meter_name").alias("sku_azure"))
        .agg(F.min("price_per_unit").alias("azure_hourly"))
    )
    key = ["aws_location", "azure_region", "sku_azure", "sku_aws"]
    both = (
        aws.join(places, "aws_location").join(pairs, "sku_aws")
        .unionByName(azure.join(places, "azure_region").join(pairs, "sku_azure"), allowMissingColumns=True)
        .groupBy(*key).agg(F.max("aws_hourly").alias("aws_hourly"), F.max("azure_hourly").alias("azure_hourly"))
    )
    difference = F.col("difference")
    return both.withColumn("difference", F.col("aws_hourly") - F.col("azure_hourly")).withColumn(
        "cheaper_vendor", F.when(difference > 0, "Azure").when(difference < 0, "AWS").when(difference == 0, "tie")
    )


def azure_aws_sku_matching(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Propose AWS equivalents for Azure VM sizes.

    An Azure VM name such as ``D4s v3`` carries its vCPU count (4) after the
    series letters. For each active USD hourly Azure meter name (at its
    cheapest region; Spot and Low Priority have no AWS counterpart here) the match is the current shared Linux AWS instance type
    (at its cheapest location) with the same vCPU count whose hourly price is
    nearest in ratio. Both sides are reduced to one row per name first; the
    nearest neighbour is then found by sorting both sides together per vCPU
    count and looking at the closest AWS rows before and after each Azure
    row, so no pairs are enumerated.
    """
    from ratebook.plans.instances import linux_base_rows, price_per_vcpu_memory
    from ratebook.plans.meters import azure_vm_cheapest_region, is_regular

    azure = azure_vm_cheapest_region(cards).select(
        "meter_name",
        F.col("min_rate").cast("double").alias("price"),
        F.regexp_extract("meter_name", r"^[A-Za-z]+([0-9]+)", 1).alias("vcpu_text"),
    ).where((F.col("vcpu_text") != "") & is_regular(F.col("meter_name")))
    azure = azure.select("meter_name", "price", F.col("vcpu_text").cast("int").alias("vcpu"))
    sizes = (
        price_per_vcpu_memory(docs)
        .where(F.col("vcpu").isNotNull())
        .groupBy("instance_type").agg(F.min("vcpu").alias("vcpu"), F.min("memory_gib").alias("memory_gib"))
    )
    aws = (
        linux_base_rows(docs)
        .groupBy("instance_type")
        .agg(F.min("price_per_unit").cast("double").alias("price"))
        .join(sizes, "instance_type")
    )
    both = azure.select(
        "vcpu", F.ln("price").alias("lp"), "meter_name", F.lit(None).cast("string").alias("instance_type"),
        F.col("price").alias("azure_hourly"), F.lit(None).cast("double").alias("aws_hourly"),
        F.lit(None).cast("double").alias("memory_gib"),
    ).unionByName(
        aws.select(
            "vcpu", F.ln("price").alias("lp"), F.lit(None).cast("string").alias("meter_name"),
            "instance_type", F.lit(None).cast("double").alias("azure_hourly"),
            F.col("price").alias("aws_hourly"), "memory_gib",
        )
    )
    order = Window.partitionBy("vcpu").orderBy("lp", F.col("instance_type").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    aws_struct = F.when(
        F.col("instance_type").isNotNull(),
        F.struct("lp", "instance_type", "aws_hourly", "memory_gib"),
    )
    near = both.select(
        "*",
        F.last(aws_struct, ignorenulls=True).over(before).alias("below"),
        F.first(aws_struct, ignorenulls=True).over(after).alias("above"),
    ).where(F.col("meter_name").isNotNull())
    gap_below = F.col("lp") - F.col("below.lp")
    gap_above = F.col("above.lp") - F.col("lp")
    pick = F.when(
        F.col("above").isNull() | (F.col("below").isNotNull() & (gap_below <= gap_above)),
        F.col("below"),
    ).otherwise(F.col("above"))
    chosen = near.withColumn("match", pick).where(F.col("match").isNotNull())
    return chosen.select(
        F.col("meter_name").alias("azure_meter_name"),
        "vcpu",
        "azure_hourly",
        F.col("match.instance_type").alias("aws_instance_type"),
        F.col("match.memory_gib").alias("aws_memory_gib"),
        F.col("match.aws_hourly").alias("aws_hourly"),
        (F.col("match.aws_hourly") / F.col("azure_hourly")).alias("price_ratio"),
    )
