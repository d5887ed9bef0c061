"""What the intake sheet costs: under each published price list, for its managed
databases, and where to host its machines.

The sheet is first reduced to one row per machine name with how many rows ask
for it, so that a popular machine is one row in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.pricing import HOURS_PER_YEAR
from ratebook.plans.catalogs import DATABASE, compute_catalog_rows, latest_database_rows
from ratebook.plans.instances import linux_base_rows, reserved_savings
from ratebook.plans.meters import hourly_vm_rows
from ratebook.session import materialize


def _asked(intake: DataFrame, column: str) -> DataFrame:
    """``name`` and the number ``n`` of intake rows that ask for it."""
    counted = intake.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name"))
    return counted.agg(F.count(F.lit(1)).cast("decimal(12,0)").alias("n"))


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,10)")


def _yearly(hourly: Column) -> Column:
    return (hourly * F.lit(HOURS_PER_YEAR).cast("decimal(4,0)")).cast("decimal(24,10)")


def intake_cost_by_release(intake: DataFrame, docs: DataFrame) -> DataFrame:
    """The sheet's yearly on-demand cost under each published AWS price list.

    Each row is priced at its instance type's least positive yearly USD price in
    that version. Against the version before: how many rows can be priced
    for the first time or no longer, and what price changes alone cost.
    """
    rows = compute_catalog_rows(docs)
    # One row per version; its order needs no more than a handful.
    versions = materialize(rows.groupBy("version").agg(F.lit(1).alias("one")).select(
        "version", F.lag("version").over(Window.partitionBy("one").orderBy("version")).alias("previous_version")
    ))
    least = (
        rows.where((F.col("currency") == "USD") & (F.col("yearly_price") > 0))
        .groupBy("version", F.col("instance_type").alias("name")).agg(F.min("yearly_price").cast("decimal(25,10)").alias("cost"))
    )
    priced = materialize(least.join(_asked(intake, "sku_aws"), "name").select("name", "version", "cost", "n"))
    before = priced.toDF("name", "previous_version", "old", "old_n").join(versions, "previous_version").drop("previous_version")
    both = priced.join(before, ["version", "name"], "full")
    n, new, old = F.coalesce("n", "old_n"), F.col("cost"), F.col("old")
    sums = both.groupBy("version").agg(
        F.sum(F.when(new.isNotNull(), n)).alias("priced_rows"), _total(n * new).alias("total_cost"),
        F.sum(F.when(old.isNull(), n)).alias("gained_rows"), F.sum(F.when(new.isNull(), n)).alias("lost_rows"),
        _total(n * (new - old)).alias("price_effect"),
    )
    known = F.col("previous_version").isNotNull()

    def filled(column: str, kind: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(kind).alias(column)

    return versions.join(sums, "version", "left").select(
        "version", "previous_version", filled("priced_rows", "long"), filled("total_cost", "decimal(38,10)"),
        *[F.when(known, filled(c, t)).alias(c) for c, t in (("gained_rows", "long"), ("lost_rows", "long"), ("price_effect", "decimal(38,10)"))],
    )


def intake_database_cost(intake: DataFrame, docs: DataFrame) -> DataFrame:
    """Yearly cost of each managed-database instance of the sheet, per engine and
    deployment option: on demand, and under the best one- and three-year lease.

    An instance that no price list carries has one row without costs. The sheet's
    database names are a pick-list of their own and don't restrict the engine.
    """
    offered = latest_database_rows(docs).where(
        (F.col("term_type") == "OnDemand") & (F.col("currency") == "USD") & (F.col("unit") == "Hrs") & (F.col("price_per_unit") > 0)
    )
    leases = reserved_savings(docs.where(F.col("offerCode") == DATABASE.offer_code)).groupBy("version", "sku").agg(*[
        F.min(F.when(F.col("lease_contract_length") == lease, F.col("effective_hourly") * HOURS_PER_YEAR)).alias(name)
        for lease, name in (("1yr", "one_year_reserved"), ("3yr", "three_year_reserved"))
    ])
    costs = (
        offered.join(leases, ["version", "sku"], "left")
        .groupBy(F.col("instance_type").alias("name"), "database_engine", "deployment_option")
        .agg(_yearly(F.min("price_per_unit")).cast("decimal(38,10)").alias("ondemand_yearly"),
             *[F.min(c).alias(c) for c in ("one_year_reserved", "three_year_reserved")])
    )
    return _asked(intake, "aws_database_instance").join(costs, "name", "left").select(
        F.col("name").alias("aws_database_instance"), "database_engine", "deployment_option",
        F.col("n").cast("long").alias("intake_rows"), "ondemand_yearly", "one_year_reserved", "three_year_reserved",
    )


def intake_location_plan(intake: DataFrame, docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Where to host the sheet's machines: per vendor, locations in the order in
    which to open them, until every machine that the vendor offers has a place.

    Each step takes the location that offers the machines of the most rows
    still without one; ties go to the lower yearly cost, then to the smaller
    name. What each location would gain is counted anew after every step, on a table
    with one row per location and machine name. There are at most as many steps
    as locations, and a step brings one row per vendor to the driver.
    """
    aws = linux_base_rows(docs).groupBy("location", F.col("instance_type").alias("name")).agg(F.min("price_per_unit").alias("hourly"))
    azure = hourly_vm_rows(cards).groupBy(F.col("meter_region").alias("location"), F.col("meter_name").alias("name")).agg(F.min("price_per_unit").alias("hourly"))
    left = materialize(
        aws.join(_asked(intake, "sku_aws"), "name").withColumn("vendor", F.lit("AWS"))
        .unionByName(azure.join(_asked(intake, "sku_azure"), "name").withColumn("vendor", F.lit("Azure")))
        .select("vendor", "location", "name", "n", (F.col("n") * _yearly(F.col("hourly"))).cast("decimal(36,10)").alias("cost"))
    )
    steps, step = [], 0
    while True:
        gains = left.groupBy("vendor", "location").agg(F.sum("n").alias("rows"), F.sum("cost").alias("cost"))
        best = gains.groupBy("vendor").agg(F.min(F.struct(-F.col("rows"), "cost", "location")).alias("best"))
        waiting = left.select("vendor", "name", "n").distinct().groupBy("vendor").agg(F.sum("n").alias("waiting"))
        chosen = best.join(waiting, "vendor").select("vendor", "best.location", "best.cost", "waiting").collect()
        if not chosen:
            break
        step += 1
        here = [(F.col("vendor") == r.vendor) & (F.col("location") == r.location) for r in chosen]
        placed = left.where(here[0] if len(here) == 1 else here[0] | here[1])
        counts = {r.vendor: r.n for r in placed.groupBy("vendor").agg(F.sum("n").alias("n")).collect()}
        steps += [(r.vendor, step, r.location, int(counts[r.vendor]), r.cost, int(r.waiting - counts[r.vendor])) for r in chosen]
        left = materialize(left.join(placed.select("vendor", "name"), ["vendor", "name"], "left_anti"))
    return intake.sparkSession.createDataFrame(
        steps, "vendor STRING, step INT, location STRING, placed_rows BIGINT, yearly_cost DECIMAL(38,10), remaining_rows BIGINT"
    )
