"""Prices across published versions of an offer.

An offer's versions are the distinct ``version`` strings among its documents,
ordered as strings (they are ``yyyyMMddHHmmss``); the previous version of v is
the greatest smaller one. A rate key is (offer, term type, term key, rate
code, currency) - the price-row key without the version.

Version tables hold one row per (offer, version), so they are small; windows
over them are partitioned by offer. Windows over rates are partitioned by the
rate key, whose groups hold at most one row per version, so no group is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.pricing import iso_timestamp
from ratebook.operators.offers import PRODUCT_KEY, by_key, products_explode, rates_flat

RATE_KEY5 = ("offer_code", "term_type", "term_key", "rate_code", "currency")


def offer_versions(docs: DataFrame) -> DataFrame:
    """One row per (offer, version): ordinal, previous and next version, the
    offer's greatest version and the version's publication time."""
    versions = docs.groupBy(F.col("offerCode").alias("offer_code"), "version").agg(
        F.max(iso_timestamp(F.col("publicationDate"))).alias("publication_date")
    )
    by_offer = Window.partitionBy("offer_code").orderBy("version")
    whole = Window.partitionBy("offer_code")
    return versions.select(
        "offer_code",
        "version",
        "publication_date",
        F.row_number().over(by_offer).alias("version_ordinal"),
        F.lag("version").over(by_offer).alias("previous_version"),
        F.lead("version").over(by_offer).alias("next_version"),
        F.max("version").over(whole).alias("latest_version"),
        F.min("version").over(whole).alias("first_version"),
    )


def docs_of_versions(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """The documents of the given (``offer_code``, ``version``) pairs, chosen before
    anything is unnested. Pass at most a few versions per offer: the pairs are
    broadcast, so that whole documents are not shuffled."""
    wanted = versions.select(F.col("offer_code").alias("offerCode"), "version")
    return docs.join(F.broadcast(wanted), ["offerCode", "version"], "left_semi")


def _price_ratio(new: Column, old: Column) -> Column:
    return F.when(old != F.lit(0), new.cast("double") / old.cast("double"))


def price_changes_between_versions(docs: DataFrame) -> DataFrame:
    """Every price that differs from the same rate key's price in the offer's
    previous version. Keys missing from either version give no row."""
    rates = rates_flat(docs, cluster_by=RATE_KEY5).select(
        *RATE_KEY5, "version", "price_per_unit"
    )
    w = Window.partitionBy(*RATE_KEY5).orderBy("version")
    stepped = rates.select(
        *RATE_KEY5,
        "version",
        F.col("price_per_unit").alias("new_price"),
        F.lag("version").over(w).alias("held_before"),
        F.lag("price_per_unit").over(w).alias("old_price"),
    )
    versions = offer_versions(docs).select("offer_code", "version", "previous_version")
    changed = stepped.join(versions, ["offer_code", "version"]).where(
        (F.col("held_before") == F.col("previous_version"))
        & (F.col("old_price") != F.col("new_price"))
    )
    return changed.select(
        *RATE_KEY5,
        "version",
        "previous_version",
        "old_price",
        "new_price",
        _price_ratio(F.col("new_price"), F.col("old_price")).alias("change_ratio"),
    )


def rate_history_scd2(docs: DataFrame) -> DataFrame:
    """Slowly changing price history: one row per run of consecutive offer
    versions over which a rate key kept the same price."""
    versions = offer_versions(docs)
    rates = rates_flat(docs, cluster_by=RATE_KEY5).select(
        *RATE_KEY5, "version", "price_per_unit"
    )
    rates = rates.join(
        versions.select("offer_code", "version", "version_ordinal"), ["offer_code", "version"]
    )
    w = Window.partitionBy(*RATE_KEY5).orderBy("version")
    starts = (
        F.lag("version_ordinal").over(w).isNull()
        | (F.lag("version_ordinal").over(w) != F.col("version_ordinal") - 1)
        | ~F.lag("price_per_unit").over(w).eqNullSafe(F.col("price_per_unit"))
    )
    flagged = rates.withColumn("run_start", starts.cast("int"))
    runs = flagged.withColumn(
        "run", F.sum("run_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = runs.groupBy(*RATE_KEY5, "run").agg(
        F.min("version").alias("valid_from_version"),
        F.max("version").alias("valid_to_version"),
        F.count(F.lit(1)).alias("versions"),
        F.first("price_per_unit").alias("price_per_unit"),
    )
    latest = versions.select("offer_code", "latest_version").distinct()
    return grouped.join(latest, "offer_code").select(
        *RATE_KEY5,
        "valid_from_version",
        "valid_to_version",
        "versions",
        "price_per_unit",
        (F.col("valid_to_version") == F.col("latest_version")).alias("is_current"),
    )


def extend_runs(runs: DataFrame | None, rates: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored price runs with the prices of further versions merged in.

    ``runs`` has the rate key, ``valid_from_version``, ``valid_to_version``,
    ``versions`` and ``price_per_unit``; ``rates`` one row per rate key and
    version; ``versions`` per offer all its versions in order and those
    ``added`` now. A stored run is cut where an added version falls inside it,
    since the rate may be missing there. Pieces and new prices that follow each
    other with the same price then form one run. A price delivered again for a
    version that a run covers already is left out.
    """

    def ordinal(version: Column | str) -> Column:
        return F.array_position("versions", F.col(version) if isinstance(version, str) else version)

    pieces = rates.join(versions, "offer_code").select(
        *RATE_KEY5, "price_per_unit", F.col("version").alias("from"), F.col("version").alias("to"),
        ordinal("version").alias("start"), ordinal("version").alias("end"), F.lit(1).alias("delivery"),
    )
    if runs is not None:
        placed = runs.drop("versions").join(versions, "offer_code").select(
            *RATE_KEY5, "price_per_unit", "versions",
            ordinal("valid_from_version").alias("first"), ordinal("valid_to_version").alias("last"),
            F.array_sort(F.transform("added", ordinal)).alias("added"),
        )
        cuts = F.filter("added", lambda at: (at > F.col("first")) & (at < F.col("last")))
        spans = F.arrays_zip(
            F.concat(F.array("first"), F.transform(cuts, lambda at: at + 1)).alias("start"),
            F.concat(F.transform(cuts, lambda at: at - 1), F.array("last")).alias("end"),
        )
        kept = placed.select(*RATE_KEY5, "price_per_unit", "versions", F.inline(spans).alias("start", "end"))
        pieces = pieces.unionByName(kept.where(F.col("start") <= F.col("end")).select(
            *RATE_KEY5, "price_per_unit",
            F.element_at("versions", F.col("start").cast("int")).alias("from"),
            F.element_at("versions", F.col("end").cast("int")).alias("to"),
            "start", "end", F.lit(0).alias("delivery"),
        ))
    by_key = Window.partitionBy(*RATE_KEY5)
    covered = F.max("end").over(
        by_key.orderBy("start", F.desc("end"), "delivery").rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.withColumn("covered", covered).where(F.col("covered").isNull() | (F.col("end") > F.col("covered")))
    in_order = by_key.orderBy("start")
    begins = (
        F.col("covered").isNull() | (F.col("start") != F.col("covered") + 1)
        | ~F.lag("price_per_unit").over(in_order).eqNullSafe(F.col("price_per_unit"))
    )
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return numbered.groupBy(*RATE_KEY5, "run").agg(
        F.min("from").alias("valid_from_version"),
        F.max("to").alias("valid_to_version"),
        F.sum(F.col("end") - F.col("start") + 1).alias("versions"),
        F.first("price_per_unit").alias("price_per_unit"),
    ).drop("run")


def mark_current(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Price runs with ``is_current``: whether the offer's greatest version is in
    the run. ``versions`` has each offer's versions in order."""
    latest = versions.select("offer_code", F.element_at("versions", -1).alias("latest_version"))
    return runs.join(latest, "offer_code").select(
        *RATE_KEY5, "valid_from_version", "valid_to_version", "versions", "price_per_unit",
        (F.col("valid_to_version") == F.col("latest_version")).alias("is_current"),
    )


CURRENT_COLUMNS = (
    *RATE_KEY5, "price_per_unit", "unit", "effective_date", "first_version", "last_version",
    "active",
)


def summarize_rates(rates: DataFrame, *placed: str) -> DataFrame:
    """Per rate key: first and last version holding it, and price, unit and
    effective date of the last. The summary of a union equals the summary of
    the summaries, so merges in any order and re-merges give the same table.
    Columns ``placed`` that follow from the key are kept, and grouped by first."""
    return rates.groupBy(*placed, *RATE_KEY5).agg(
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
        F.max_by(
            F.struct("price_per_unit", "unit", "effective_date"), F.col("last_version")
        ).alias("latest"),
    ).select(
        *placed,
        *RATE_KEY5,
        F.col("latest.price_per_unit").alias("price_per_unit"),
        F.col("latest.unit").alias("unit"),
        F.col("latest.effective_date").alias("effective_date"),
        "first_version",
        "last_version",
    )


def version_rates(rates: DataFrame) -> DataFrame:
    """Price rows in the shape :func:`summarize_rates` merges."""
    return rates.select(
        *RATE_KEY5,
        "price_per_unit",
        "unit",
        "effective_date",
        F.col("version").alias("first_version"),
        F.col("version").alias("last_version"),
    )


def with_active(summary: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Mark keys whose last version is the offer's greatest version."""
    return summary.join(latest_versions, "offer_code", "left").select(
        *RATE_KEY5,
        "price_per_unit",
        "unit",
        "effective_date",
        "first_version",
        "last_version",
        F.coalesce(F.col("last_version") == F.col("latest_version"), F.lit(False)).alias(
            "active"
        ),
    )


def rate_current_upsert(docs: DataFrame) -> DataFrame:
    """The current-price table that merging every version, oldest first,
    leaves behind: one row per rate key ever seen."""
    summary = summarize_rates(version_rates(rates_flat(docs, cluster_by=RATE_KEY5)))
    latest = docs.groupBy(F.col("offerCode").alias("offer_code")).agg(
        F.max("version").alias("latest_version")
    )
    return with_active(summary, latest)


def sku_lifecycle(docs: DataFrame) -> DataFrame:
    """First and last version of each product SKU, gaps between, and retirement."""
    versions = offer_versions(docs)
    held = (
        products_explode(docs)
        .where(F.col("sku").isNotNull())
        .select("offer_code", "sku", "version")
        .distinct()
    )
    held = held.join(
        versions.select("offer_code", "version", "version_ordinal", "latest_version"),
        ["offer_code", "version"],
    )
    per_sku = held.groupBy("offer_code", "sku").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count(F.lit(1)).alias("versions_present"),
        (F.max("version_ordinal") - F.min("version_ordinal") + 1).alias("span"),
        F.first("latest_version").alias("latest_version"),
    )
    return per_sku.select(
        "offer_code",
        "sku",
        "first_version",
        "last_version",
        "versions_present",
        (F.col("versions_present") < F.col("span")).alias("has_gap"),
        (F.col("last_version") < F.col("latest_version")).alias("retired"),
    )


def version_sku_churn(docs: DataFrame) -> DataFrame:
    """Per offer and version: product SKUs added, removed and kept against the
    previous version, and how many prices changed."""
    versions = offer_versions(docs)
    held = (
        products_explode(docs)
        .where(F.col("sku").isNotNull())
        .select("offer_code", "sku", "version")
        .distinct()
    )
    w = Window.partitionBy("offer_code", "sku").orderBy("version")
    steps = held.select(
        "offer_code",
        "version",
        F.lag("version").over(w).alias("held_before"),
        F.lead("version").over(w).alias("held_after"),
    ).join(
        versions.select("offer_code", "version", "previous_version", "next_version"),
        ["offer_code", "version"],
    )
    added = steps.groupBy("offer_code", "version").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum(
            F.when(
                F.col("held_before").isNull()
                | F.col("previous_version").isNull()
                | (F.col("held_before") != F.col("previous_version")),
                1,
            ).otherwise(0)
        ).alias("added"),
    )
    removed = (
        steps.where(
            F.col("next_version").isNotNull()
            & (F.col("held_after").isNull() | (F.col("held_after") != F.col("next_version")))
        )
        .groupBy("offer_code", F.col("next_version").alias("version"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    changes = (
        price_changes_between_versions(docs)
        .groupBy("offer_code", "version")
        .agg(F.count(F.lit(1)).alias("price_changes"))
    )
    out = (
        versions.select("offer_code", "version")
        .join(added, ["offer_code", "version"], "left")
        .join(removed, ["offer_code", "version"], "left")
        .join(changes, ["offer_code", "version"], "left")
    )
    skus = F.coalesce(F.col("skus"), F.lit(0)).cast("long")
    added_n = F.coalesce(F.col("added"), F.lit(0)).cast("long")
    return out.select(
        "offer_code",
        "version",
        skus.alias("skus"),
        added_n.alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("long").alias("removed"),
        (skus - added_n).alias("kept"),
        F.coalesce(F.col("price_changes"), F.lit(0)).cast("long").alias("price_changes"),
    )


def family_price_trend(docs: DataFrame) -> DataFrame:
    """How on-demand prices of each family moved between an offer's first and
    latest versions, over rate keys present in both."""
    from ratebook.plans.flat import rates_with_products

    bounds = offer_versions(docs).select("offer_code", "first_version", "latest_version").distinct()
    ends = bounds.select("offer_code", F.explode(F.array("first_version", "latest_version")).alias("version"))
    held = docs_of_versions(docs, ends)
    rows = rates_with_products(held, term_types=["OnDemand"]).join(bounds, "offer_code")
    key = ["offer_code", "term_key", "rate_code", "currency"]
    first = rows.where(F.col("version") == F.col("first_version")).select(
        *key, F.col("price_per_unit").alias("first_price")
    )
    latest = rows.where(F.col("version") == F.col("latest_version")).select(
        *key, "product_family", "first_version", "latest_version",
        F.col("price_per_unit").alias("latest_price"),
    )
    both = latest.join(first, key)
    ratio = F.when(
        F.col("first_price") > 0,
        F.col("latest_price").cast("double") / F.col("first_price").cast("double"),
    )
    return both.groupBy("offer_code", "product_family", "currency").agg(
        F.first("first_version").alias("first_version"),
        F.first("latest_version").alias("latest_version"),
        F.count(F.lit(1)).alias("rate_keys"),
        F.sum(F.when(F.col("latest_price") != F.col("first_price"), 1).otherwise(0))
        .cast("long")
        .alias("changed"),
        F.avg(ratio).alias("avg_ratio"),
    ).select(
        "offer_code", "product_family", "currency", "first_version", "latest_version",
        "rate_keys", "changed", "avg_ratio",
    )


DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def price_as_of(docs: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Every rate as it stood at ``as_of`` (UTC): the rows of each offer's
    latest version published by then."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    as_of_ts = F.to_timestamp(F.lit(as_of))
    in_force = (
        offer_versions(docs)
        .where(F.col("publication_date") <= as_of_ts)
        .groupBy("offer_code")
        .agg(F.max_by("version", F.struct("publication_date", "version")).alias("version"))
    )
    rates = rates_flat(docs_of_versions(docs, in_force))
    return rates.select(
        "offer_code", "term_type", "term_key", "rate_code", "currency", "version",
        "price_per_unit", "unit", "effective_date",
    )


def attribute_schema_drift(docs: DataFrame) -> DataFrame:
    """Attribute names that appear in or disappear from a product family
    between consecutive versions of an offer."""
    versions = offer_versions(docs).select(
        "offer_code", "version", "previous_version", "next_version"
    )
    named = products_explode(docs).select(
        *PRODUCT_KEY, "product_family", F.array_distinct(F.map_keys("attributes")).alias("names")
    )
    # Each product has a name once, so counting rows counts products.
    attrs = (
        by_key(named, *PRODUCT_KEY).dropDuplicates(list(PRODUCT_KEY))
        .select("offer_code", "product_family", "version", F.explode("names").alias("attribute"))
        .groupBy("offer_code", "product_family", "version", "attribute")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    w = Window.partitionBy("offer_code", "product_family", "attribute").orderBy("version")
    steps = attrs.select(
        "*",
        F.lag("version").over(w).alias("held_before"),
        F.lead("version").over(w).alias("held_after"),
    ).join(versions, ["offer_code", "version"])
    added = steps.where(
        F.col("previous_version").isNotNull()
        & (F.col("held_before").isNull() | (F.col("held_before") != F.col("previous_version")))
    ).select(
        "offer_code", "product_family", "version", "attribute",
        F.lit("added").alias("change"), "products",
    )
    removed = steps.where(
        F.col("next_version").isNotNull()
        & (F.col("held_after").isNull() | (F.col("held_after") != F.col("next_version")))
    ).select(
        "offer_code", "product_family", F.col("next_version").alias("version"), "attribute",
        F.lit("removed").alias("change"), "products",
    )
    return added.unionByName(removed)


def current_versions(index: DataFrame) -> DataFrame:
    """Offer code -> current version, read from the index's currentVersionUrl
    (the path segment before the final ``/index.json``)."""
    offers = index.select(F.explode("offers").alias("offer_code", "offer"))
    return offers.select(
        "offer_code",
        F.regexp_extract(F.col("offer.currentVersionUrl"), r"([^/]+)/index\.json$", 1).alias(
            "current_version"
        ),
    ).where(F.col("current_version") != F.lit(""))


def current_version_rates(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Price rows of only the version each offer's index entry marks current."""
    current = current_versions(index).select(
        "offer_code", F.col("current_version").alias("version")
    )
    rates = rates_flat(docs_of_versions(docs, current))
    return rates.select(
        "offer_code", "version", "term_type", "term_key", "rate_code", "currency", "sku",
        "unit", "price_per_unit",
    )
