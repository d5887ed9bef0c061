"""Analyses of instance prices: normalised prices, cheapest locations, a
location price index, top-k lists, reserved-term savings, engine premiums,
tiered usage costs, price distributions and a log-size price model.

Every analysis first reduces rows with grouped aggregates (partial
aggregation runs before the shuffle, so a hot instance type or location does
not land whole in one task); windows run only over those reduced tables.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.pricing import HOURS_PER_YEAR
from ratebook.functions.text import gib_amount, whole_number_int
from ratebook.operators.offers import rates_flat
from ratebook.plans.catalogs import azure_compute_rows, compute_catalog_rows, latest_compute_rows, latest_database_rows
from ratebook.plans.history import docs_of_versions

SIZE_ATTRIBUTES = (
    ("vcpu", "vcpu_text"),
    ("memory", "memory_text"),
    ("preInstalledSw", "pre_installed_sw"),
    ("capacitystatus", "capacity_status"),
)


def latest_hourly_compute(docs: DataFrame) -> DataFrame:
    """Compute-catalog rows at the catalog's greatest version, in USD per hour,
    with the product's size attributes."""
    rows = latest_compute_rows(docs, extra_attributes=SIZE_ATTRIBUTES)
    return rows.where((F.col("currency") == "USD") & (F.col("unit") == "Hrs"))


def price_per_vcpu_memory(docs: DataFrame) -> DataFrame:
    """Current on-demand instance prices per vCPU-hour and per GiB-hour."""
    rows = latest_hourly_compute(docs)
    vcpu = whole_number_int(F.col("vcpu_text"))
    memory = gib_amount(F.col("memory_text"))
    price = F.col("price_per_unit").cast("double")
    sized = rows.select(
        "version", "term_key", "rate_code", "sku", "instance_type", "location",
        "operating_system", "price_per_unit", vcpu.alias("vcpu"), memory.alias("memory_gib"),
    )
    return sized.select(
        "*",
        F.when(F.col("vcpu") != 0, price / F.col("vcpu")).alias("price_per_vcpu"),
        F.when(F.col("memory_gib") != 0, price / F.col("memory_gib")).alias("price_per_gib"),
    )


def linux_base_rows(docs: DataFrame) -> DataFrame:
    """Current shared-tenancy Linux on-demand instance prices without extra
    software, the base of the location comparisons."""
    rows = latest_hourly_compute(docs)
    return rows.where(
        (F.col("product_family") == "Compute Instance")
        & (F.col("operating_system") == "Linux")
        & (F.col("tenancy") == "Shared")
        & (F.col("price_per_unit") > 0)
        & F.col("instance_type").isNotNull()
        & F.col("location").isNotNull()
        & (F.col("pre_installed_sw") == "NA")
        & (F.col("capacity_status") == "Used")
    )


def cheapest_location_per_instance_type(docs: DataFrame) -> DataFrame:
    """For each instance type, the cheapest location and the price spread."""
    base = linux_base_rows(docs)
    return base.groupBy("instance_type").agg(
        F.min_by("location", F.struct("price_per_unit", "location")).alias("cheapest_location"),
        F.min("price_per_unit").alias("min_price"),
        F.max("price_per_unit").alias("max_price"),
        F.count_distinct("location").alias("locations"),
    )


def _type_location_prices(docs: DataFrame) -> DataFrame:
    return (
        linux_base_rows(docs)
        .groupBy("location", "instance_type")
        .agg(F.min("price_per_unit").alias("price"))
    )


def location_price_index(docs: DataFrame) -> DataFrame:
    """How much more each location's Linux instances cost than the cheapest
    location, averaged geometrically over instance types (1.0 = always cheapest)."""
    prices = _type_location_prices(docs)
    cheapest = prices.groupBy("instance_type").agg(F.min("price").alias("type_min"))
    joined = prices.join(cheapest, "instance_type")
    log_ratio = F.ln(F.col("price").cast("double") / F.col("type_min").cast("double"))
    return joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("instance_types"),
        F.exp(F.avg(log_ratio)).alias("price_index"),
        F.avg(F.when(F.col("price") == F.col("type_min"), 1.0).otherwise(0.0)).alias(
            "cheapest_share"
        ),
    )


def top_instance_types_per_location(docs: DataFrame, k: int = 5) -> DataFrame:
    """The k most expensive Linux instance types per location (a top-k report)."""
    prices = _type_location_prices(docs)
    w = Window.partitionBy("location").orderBy(F.col("price").desc(), F.col("instance_type"))
    ranked = prices.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("location", "rank", "instance_type", "price")


LEASE_YEARS = {"1yr": 1, "3yr": 3}


def _latest_docs(docs: DataFrame) -> DataFrame:
    """The documents of each offer's greatest version, chosen by their headers
    before anything is unnested."""
    return docs_of_versions(docs, docs.groupBy(F.col("offerCode").alias("offer_code")).agg(F.max("version").alias("version")))


def reserved_savings(docs: DataFrame) -> DataFrame:
    """Effective hourly cost, savings against on-demand and break-even hours
    of every one- and three-year reserved term (current versions, USD)."""
    rates = rates_flat(_latest_docs(docs), term_types=["OnDemand", "Reserved"]).where(F.col("currency") == "USD")
    reserved = rates.where(
        (F.col("term_type") == "Reserved")
        & F.col("lease_contract_length").isin(list(LEASE_YEARS))
    )
    price = F.col("price_per_unit").cast("double")
    terms = reserved.groupBy("offer_code", "version", "term_key").agg(
        F.first("sku", ignorenulls=True).alias("sku"),
        F.first("lease_contract_length").alias("lease_contract_length"),
        F.first("offering_class").alias("offering_class"),
        F.first("purchase_option").alias("purchase_option"),
        F.coalesce(F.sum(F.when(F.col("unit") == "Quantity", price)), F.lit(0.0)).alias(
            "upfront_fee"
        ),
        F.sum(F.when(F.col("unit") == "Hrs", price)).alias("reserved_hourly"),
    )
    on_demand = (
        rates.where((F.col("term_type") == "OnDemand") & (F.col("unit") == "Hrs"))
        .groupBy("offer_code", "version", "sku")
        .agg(F.min(price).alias("od_hourly"))
    )
    joined = terms.join(on_demand, ["offer_code", "version", "sku"])
    years = F.when(F.col("lease_contract_length") == "1yr", F.lit(1.0)).otherwise(F.lit(3.0))
    effective = F.col("reserved_hourly") + F.col("upfront_fee") / (F.lit(8760.0) * years)
    out = joined.withColumn("effective_hourly", effective)
    return out.select(
        "offer_code", "version", "sku", "term_key", "lease_contract_length", "offering_class",
        "purchase_option", "od_hourly", "upfront_fee", "reserved_hourly", "effective_hourly",
        F.when(
            F.col("od_hourly") != 0, F.lit(1.0) - F.col("effective_hourly") / F.col("od_hourly")
        ).alias("savings_fraction"),
        F.when(
            (F.col("upfront_fee") > 0) & (F.col("od_hourly") > F.col("reserved_hourly")),
            F.col("upfront_fee") / (F.col("od_hourly") - F.col("reserved_hourly")),
        ).alias("breakeven_hours"),
    )


def reserved_coverage_by_intake(intake: DataFrame, docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Yearly cost of the intake sheet under each vendor's best reservation, per
    migration strategy and lease, and how many of its rows a reservation covers.

    Machine names match exactly. Each strategy has a row per vendor and lease
    even if nothing is covered. The sheet is reduced to one row per strategy
    and name before it meets the prices.
    """
    current = _latest_docs(docs.where(F.col("offerCode") == "AmazonEC2"))
    machines = compute_catalog_rows(current).select("version", "sku", "instance_type").distinct()
    aws = reserved_savings(current).join(machines, ["version", "sku"]).select(
        F.lit("AWS").alias("vendor"), F.col("lease_contract_length").alias("lease"),
        F.col("instance_type").alias("name"), (F.col("effective_hourly") * HOURS_PER_YEAR).alias("price"),
    )
    estimates = F.explode(F.create_map(F.lit("1yr"), "one_year_reservation", F.lit("3yr"), "three_year_reservation"))
    azure = azure_compute_rows(cards).where(F.col("currency") == "USD").select(
        F.lit("Azure").alias("vendor"), F.col("meter_name").alias("name"), estimates.alias("lease", "price")
    )
    best = aws.unionByName(azure).where(F.col("price") > 0).groupBy("vendor", "lease", "name").agg(F.min("price").alias("price"))
    asked = (
        intake.select("infra_disposition", F.explode(F.create_map(F.lit("AWS"), "sku_aws", F.lit("Azure"), "sku_azure")).alias("vendor", "name"))
        .groupBy("infra_disposition", "vendor", "name").agg(F.count("*").alias("n"))
        .withColumn("lease", F.explode(F.array(*map(F.lit, LEASE_YEARS))))
    )
    n, price = F.col("n"), F.col("price")
    return asked.join(best, ["vendor", "lease", "name"], "left").groupBy("infra_disposition", "vendor", "lease").agg(
        F.sum(n).alias("intake_rows"),
        F.sum(F.when(price.isNotNull(), n).otherwise(0)).alias("covered_rows"),
        F.coalesce(F.sum(n * price), F.lit(0.0)).alias("yearly_cost"),
    )


def reservation_recommendation(docs: DataFrame, intake: DataFrame) -> DataFrame:
    """For each instance type the intake sheet asks for, the cheapest reserved
    option per location, against on-demand."""
    base = linux_base_rows(docs).select("version", "sku", "instance_type", "location").distinct()
    savings = reserved_savings(docs).where(F.col("offer_code") == "AmazonEC2")
    candidates = savings.join(base, ["version", "sku"])
    demand = (
        intake.where(F.col("sku_aws").isNotNull())
        .groupBy("sku_aws")
        .agg(F.count(F.lit(1)).alias("intake_rows"))
    )
    # The best term per (type, location) is the minimum of an ordering struct
    # (NULLs last, then the tie-breakers), a grouped aggregate that is reduced
    # on the map side, so a popular type in a popular location stays cheap.
    order_then_payload = F.struct(
        F.col("effective_hourly").isNull().alias("k1"), F.col("effective_hourly").alias("k2"),
        F.col("lease_contract_length").isNull().alias("k3"), F.col("lease_contract_length").alias("k4"),
        F.col("offering_class").isNull().alias("k5"), F.col("offering_class").alias("k6"),
        F.col("purchase_option").isNull().alias("k7"), F.col("purchase_option").alias("k8"),
        F.col("term_key").alias("k9"),
        F.col("od_hourly"), F.col("savings_fraction"),
    )
    best = (
        candidates.groupBy("instance_type", "location")
        .agg(F.min(order_then_payload).alias("best"))
        .join(demand, F.col("instance_type") == F.col("sku_aws"))
    )
    return best.select(
        "sku_aws", "location", "intake_rows",
        F.col("best.k9").alias("term_key"),
        F.col("best.k4").alias("lease_contract_length"),
        F.col("best.k6").alias("offering_class"),
        F.col("best.k8").alias("purchase_option"),
        F.col("best.od_hourly").alias("od_hourly"),
        F.col("best.k2").alias("effective_hourly"),
        F.col("best.savings_fraction").alias("savings_fraction"),
    )


def rds_engine_premium(docs: DataFrame) -> DataFrame:
    """Each database engine's price relative to the cheapest engine for the same
    instance type, location and deployment option."""
    rows = latest_database_rows(docs).where(
        (F.col("term_type") == "OnDemand")
        & (F.col("currency") == "USD")
        & (F.col("unit") == "Hrs")
        & F.col("instance_type").isNotNull()
        & (F.col("price_per_unit") > 0)
    )
    per_engine = rows.groupBy(
        "instance_type", "location", "deployment_option", "database_engine"
    ).agg(F.min("price_per_unit").alias("price"))
    same_slot = Window.partitionBy("instance_type", "location", "deployment_option")
    with_min = per_engine.withColumn("cheapest_engine_price", F.min("price").over(same_slot))
    return with_min.select(
        "instance_type", "location", "deployment_option", "database_engine", "price",
        "cheapest_engine_price",
        (F.col("price").cast("double") / F.col("cheapest_engine_price").cast("double")).alias(
            "premium"
        ),
    )


STORAGE_UNITS = ("GB", "GB-Mo", "GB-month")


def tiered_usage_cost(docs: DataFrame, usage: float | str = 100000) -> DataFrame:
    """Cost of ``usage`` GB under each graduated on-demand price term, summing
    each tier's price over the part of the usage that falls in its range."""
    rates = rates_flat(_latest_docs(docs), term_types=["OnDemand"]).where(F.col("currency") == "USD")
    amount = F.lit(str(usage)).cast("decimal(28,10)")
    upper = F.when(F.col("end_range").isNull() | (F.col("end_range") > amount), amount).otherwise(
        F.col("end_range")
    )
    quantity = F.greatest(upper - F.col("begin_range"), F.lit(0).cast("decimal(28,10)"))
    # A product of the full types needs more than 38 digits. Whole and fractional
    # amounts are multiplied apart, each exactly, and only the last sum is rounded.
    price, whole = F.col("price_per_unit"), F.floor(quantity).cast("decimal(18,0)")
    dollars = F.floor(price).cast("decimal(10,0)")
    products = (dollars * whole, (price - dollars).cast("decimal(10,10)") * whole, price * (quantity - whole).cast("decimal(10,10)"))
    cost = reduce(add, (F.sum(p).cast("decimal(35,10)") for p in products))
    qualifies = F.col("unit").isin(list(STORAGE_UNITS)) & F.col("begin_range").isNotNull()
    per_term = rates.groupBy("offer_code", "version", "term_key").agg(
        F.bool_and(F.coalesce(qualifies, F.lit(False))).alias("qualifies"),
        F.first("sku", ignorenulls=True).alias("sku"),
        F.min("unit").alias("unit"),
        F.count(F.lit(1)).alias("tiers"),
        cost.alias("cost"),
    )
    return per_term.where(F.col("qualifies")).select(
        "offer_code", "version", "term_key", "sku", "unit", "tiers",
        amount.alias("usage"), F.col("cost").cast("decimal(38,10)").alias("cost"),
    )


def _current_usd_ondemand(docs: DataFrame) -> DataFrame:
    from ratebook.plans.flat import rates_with_products

    return rates_with_products(_latest_docs(docs), term_types=["OnDemand"]).where(F.col("currency") == "USD")


def price_histogram(docs: DataFrame) -> DataFrame:
    """Current on-demand USD prices per offer and family in powers of ten."""
    rows = _current_usd_ondemand(docs)
    bucket = F.when(
        F.col("price_per_unit") > 0,
        F.floor(F.log10(F.col("price_per_unit").cast("double"))).cast("int"),
    )
    return rows.withColumn("bucket", bucket).groupBy("offer_code", "product_family", "bucket").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_distinct("sku").alias("skus"),
        F.min("price_per_unit").alias("min_price"),
        F.max("price_per_unit").alias("max_price"),
    )


def price_quantiles_approx(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current positive on-demand
    USD prices per offer and family (rank error about ``1/accuracy`` of n)."""
    rows = _current_usd_ondemand(docs).where(F.col("price_per_unit") > 0)
    q = F.percentile_approx("price_per_unit", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("offer_code", "product_family").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "offer_code", "product_family", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def distinct_skus_approx(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product SKUs per offer and location over all versions
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    from ratebook.operators.offers import products_flat

    products = products_flat(docs, attributes=(("location", "location"),))
    return products.groupBy("offer_code", "location").agg(
        F.approx_count_distinct("sku", rsd).alias("approx_skus")
    )


def _ols_inputs(docs: DataFrame) -> DataFrame:
    rows = price_per_vcpu_memory(docs).where(
        (F.col("price_per_unit") > 0) & (F.col("vcpu") > 0) & (F.col("memory_gib") > 0)
    )
    return rows.withColumns(
        {
            "y": F.ln(F.col("price_per_unit").cast("double")),
            "x1": F.ln(F.col("vcpu").cast("double")),
            "x2": F.ln(F.col("memory_gib")),
        }
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    renamed = right.withColumnRenamed(key, "__k")
    return left.join(renamed, left[key].eqNullSafe(renamed["__k"])).drop("__k")


def price_model_fit(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per operating system, ordinary least squares of ln(price) on ln(vCPU) and
    ln(memory GiB). Two passes of grouped sums (means, then centred moments)
    keep it distributed and numerically stable. Coefficients are NULL when the
    regressors are not linearly independent."""
    data = _ols_inputs(docs) if rows is None else rows
    means = data.groupBy("operating_system").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.avg("y").alias("my"),
    )
    centred = _null_safe_join(data, means, "operating_system").withColumns(
        {"d1": F.col("x1") - F.col("m1"), "d2": F.col("x2") - F.col("m2"), "dy": F.col("y") - F.col("my")}
    )
    moments = centred.groupBy("operating_system").agg(
        F.first("n").alias("n"), F.first("m1").alias("m1"), F.first("m2").alias("m2"),
        F.first("my").alias("my"),
        F.sum(F.col("d1") * F.col("d1")).alias("s11"),
        F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"),
        F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    solvable = (
        (F.col("n") >= 3)
        & (F.col("s11") > 0)
        & (F.col("s22") > 0)
        & (det > F.lit(1e-10) * F.col("s11") * F.col("s22"))
    )
    b1 = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    b2 = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    fit = moments.withColumns(
        {
            "vcpu_coef": F.when(solvable, b1),
            "memory_coef": F.when(solvable, b2),
        }
    )
    ssr = F.col("syy") - F.col("vcpu_coef") * F.col("s1y") - F.col("memory_coef") * F.col("s2y")
    ssr = F.greatest(ssr, F.lit(0.0))
    return fit.select(
        "operating_system",
        F.col("n").cast("long").alias("n"),
        (F.col("my") - F.col("vcpu_coef") * F.col("m1") - F.col("memory_coef") * F.col("m2")).alias(
            "intercept"
        ),
        "vcpu_coef",
        "memory_coef",
        F.when(
            F.col("vcpu_coef").isNotNull() & (F.col("syy") > 0), F.lit(1.0) - ssr / F.col("syy")
        ).alias("r2"),
        F.when(F.col("vcpu_coef").isNotNull(), F.sqrt(ssr / F.col("n"))).alias("residual_sd"),
    )


def price_anomalies(docs: DataFrame, z: float = 3.0) -> DataFrame:
    """Instance prices more than ``z`` residual standard deviations from what
    the fitted size model predicts for their operating system."""
    data = _ols_inputs(docs)
    fit = price_model_fit(docs, rows=data)
    joined = _null_safe_join(data, fit.drop("n"), "operating_system").where(
        F.col("vcpu_coef").isNotNull()
    )
    fitted = F.col("intercept") + F.col("vcpu_coef") * F.col("x1") + F.col("memory_coef") * F.col("x2")
    scored = joined.withColumn("fitted", fitted).withColumn("residual", F.col("y") - F.col("fitted"))
    flagged = scored.where(F.abs(F.col("residual")) > F.lit(z) * F.col("residual_sd"))
    return flagged.select(
        "version", "term_key", "rate_code", "sku", "instance_type", "location",
        "operating_system", "price_per_unit", F.exp("fitted").alias("fitted_price"), "residual",
    )
