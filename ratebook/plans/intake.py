"""The infrastructure intake sheet: cleaning, profiling, pricing its machine
names against the catalogs, and linking names through shared rows.

The sheet's columns are independent pick-lists, so a row's Azure and AWS
names are never claimed to be equivalent machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import EXPIRED_SUFFIX, empty_to_null, trim_ws
from ratebook.plans.catalogs import azure_compute_rows, compute_catalog_rows, latest_compute_rows
from ratebook.schemas import INTAKE_COLUMNS


def clean_names(intake: DataFrame) -> DataFrame:
    """Normalised machine names of every intake row: AWS trimmed and lower-cased,
    Azure trimmed and stripped of one ``' - Expired'`` suffix (flagged)."""
    aws = empty_to_null(F.lower(trim_ws(F.col("sku_aws"))))
    azure_trimmed = trim_ws(F.col("sku_azure"))
    expired = azure_trimmed.endswith(EXPIRED_SUFFIX)
    stripped = F.regexp_replace(azure_trimmed, f"{EXPIRED_SUFFIX}$", "")
    azure = empty_to_null(trim_ws(stripped))
    return intake.select(
        azure.alias("sku_azure"),
        aws.alias("sku_aws"),
        F.when(F.col("sku_azure").isNotNull(), expired).alias("azure_expired"),
    )


def intake_clean(intake: DataFrame) -> DataFrame:
    """Cleaned (Azure, AWS, expired) triples with how many raw rows map to each."""
    return (
        clean_names(intake)
        .groupBy("sku_azure", "sku_aws", "azure_expired")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )


def intake_profile(intake: DataFrame) -> DataFrame:
    """Column-by-column checks: filled cells, distinct values, padding, expired
    names and all-upper-case values."""
    cells = intake.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in INTAKE_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    filled = F.col("value").isNotNull() & (F.col("value") != "")
    value = F.when(filled, F.col("value"))
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("filled"),
        F.count_distinct(value).alias("distinct_values"),
        F.count(F.when(filled & F.col("value").rlike(r"^\s|\s$"), 1)).alias("padded"),
        F.count(
            F.when(filled & F.regexp_replace(F.col("value"), r"\s+$", "").endswith("- Expired"), 1)
        ).alias("expired"),
        F.count(
            F.when(filled & F.col("value").rlike("[A-Z]") & ~F.col("value").rlike("[a-z]"), 1)
        ).alias("upper_case"),
    )


def intake_unpriced_skus(intake: DataFrame, docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Intake machine names no price list can price, per vendor, with a flag for
    names that match once trimmed, lower-cased and stripped of the expired suffix."""
    aws_types = compute_catalog_rows(docs).select(F.col("instance_type").alias("name")).distinct()
    azure_names = azure_compute_rows(cards).select(F.col("meter_name").alias("name")).distinct()

    def unpriced(column: str, vendor: str, names: DataFrame, strip_expired: bool) -> DataFrame:
        asked = (
            intake.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("sku"))
            .agg(F.count(F.lit(1)).alias("intake_rows"))
        )
        missing = asked.join(names, F.col("sku") == F.col("name"), "left_anti")
        near = F.lower(trim_ws(F.col("sku")))
        if strip_expired:
            near = F.regexp_replace(near, f"{EXPIRED_SUFFIX.lower()}$", "")
        lowered = names.select(F.lower("name").alias("lname")).distinct()
        flagged = missing.withColumn("near_key", near).join(
            lowered.withColumn("near_match", F.lit(True)),
            F.col("near_key") == F.col("lname"),
            "left",
        )
        return flagged.select(
            F.lit(vendor).alias("vendor"),
            "sku",
            "intake_rows",
            F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"),
        )

    return unpriced("sku_aws", "AWS", aws_types, False).unionByName(
        unpriced("sku_azure", "Azure", azure_names, True)
    )


def _latest_compute(docs: DataFrame) -> DataFrame:
    return latest_compute_rows(docs)


def intake_demand_by_type(intake: DataFrame, docs: DataFrame) -> DataFrame:
    """Demand for each AWS instance type in the sheet, with its cheapest current
    on-demand hourly price and priced locations."""
    demand = (
        intake.where(F.col("sku_aws").isNotNull())
        .groupBy("sku_aws")
        .agg(F.count(F.lit(1)).alias("intake_rows"))
    )
    prices = (
        _latest_compute(docs)
        .where((F.col("currency") == "USD") & (F.col("unit") == "Hrs") & (F.col("price_per_unit") > 0))
        .groupBy("instance_type")
        .agg(
            F.min("price_per_unit").alias("min_hourly"),
            F.count_distinct("location").alias("locations"),
            F.count(F.lit(1)).alias("price_rows"),
        )
    )
    joined = demand.join(prices, F.col("sku_aws") == F.col("instance_type"), "left")
    return joined.select(
        "sku_aws",
        "intake_rows",
        "min_hourly",
        F.coalesce(F.col("locations"), F.lit(0)).cast("long").alias("locations"),
        F.coalesce(F.col("price_rows"), F.lit(0)).cast("long").alias("price_rows"),
    )


def cheapest_yearly(docs: DataFrame, cards: DataFrame, currency: str = "USD"):
    """Least positive yearly price per AWS instance type (current version) and
    per Azure VM meter name, in one currency."""
    aws = (
        _latest_compute(docs)
        .where((F.col("currency") == currency) & (F.col("yearly_price") > 0))
        .groupBy("instance_type")
        .agg(F.min("yearly_price").alias("aws_yearly_price"))
    )
    azure = (
        azure_compute_rows(cards)
        .where((F.col("currency") == currency) & (F.col("yearly_price") > 0))
        .groupBy("meter_name")
        .agg(F.min("yearly_price").alias("azure_yearly_price"))
    )
    return aws, azure


def migration_cost_estimate(intake: DataFrame, docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Yearly cost of the sheet per migration strategy at each vendor's cheapest
    matching USD price."""
    aws, azure = cheapest_yearly(docs, cards, "USD")
    priced = intake.select("infra_disposition", "sku_aws", "sku_azure").join(
        aws, F.col("sku_aws") == F.col("instance_type"), "left"
    ).join(azure, F.col("sku_azure") == F.col("meter_name"), "left")
    zero = F.lit(0).cast("decimal(38,10)")
    return priced.groupBy("infra_disposition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("aws_yearly_price").alias("aws_priced"),
        F.coalesce(F.sum("aws_yearly_price"), zero).cast("decimal(38,10)").alias("aws_total"),
        F.count("azure_yearly_price").alias("azure_priced"),
        F.coalesce(F.sum("azure_yearly_price"), zero).cast("decimal(38,10)").alias("azure_total"),
    )


def intake_sku_components(intake: DataFrame) -> DataFrame:
    """Connected components of machine names linked by intake rows.

    Nodes are ``AWS:<name>`` and ``Azure:<name>`` over cleaned names; each row
    with both names is an edge. Every node starts labelled by itself; each
    round offers every label across every edge and keeps the least
    (a distributed join and aggregate), then jumps each label to its own
    label's label, which shortens long chains geometrically. Labels only
    decrease and stay inside their component, so the loop ends, exactly, when
    a round changes nothing; each component is then labelled by its least
    node. Lineage is cut with a checkpoint every round.
    """
    from ratebook.session import materialize

    cleaned = clean_names(intake)
    aws_node = F.concat(F.lit("AWS:"), F.col("sku_aws"))
    azure_node = F.concat(F.lit("Azure:"), F.col("sku_azure"))
    nodes = (
        cleaned.where(F.col("sku_aws").isNotNull()).select(aws_node.alias("node"))
        .unionByName(cleaned.where(F.col("sku_azure").isNotNull()).select(azure_node.alias("node")))
        .distinct()
    )
    pairs = cleaned.where(F.col("sku_aws").isNotNull() & F.col("sku_azure").isNotNull()).select(
        aws_node.alias("a"), azure_node.alias("b")
    ).distinct()
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(edges)
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = edges.join(labels, edges.a == labels.node).select(
            F.col("b").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "node", "left").select(
            "node",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("next"),
        )
        hop = stepped.select(F.col("node").alias("via"), F.col("next").alias("via_label"))
        jumped = stepped.join(hop, stepped.next == hop.via, "left").select(
            "node",
            F.least(F.col("next"), F.coalesce(F.col("via_label"), F.col("next"))).alias("next"),
            "label",
        )
        updated = materialize(
            jumped.select("node", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("changed"))
        )
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    vendor = F.when(F.col("node").startswith("AWS:"), F.lit("AWS")).otherwise(F.lit("Azure"))
    sku = F.expr("substring(node, instr(node, ':') + 1)")
    return out.select(
        vendor.alias("vendor"),
        sku.alias("sku"),
        F.col("label").alias("component"),
        F.col("component_size").cast("long"),
    )
