"""Unnesting AWS offer documents into flat product and price rows.

An offer document nests products as ``SKU -> product`` and prices as
``term type -> SKU -> term key -> term``, each term holding ``rate code ->
price dimension`` and each dimension ``currency -> price``. Documents arrive
as shards, and whole shards may be delivered twice, so every flattened table
is de-duplicated on its natural key. Each explode is inner: a NULL or empty
map contributes no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.pricing import iso_timestamp, price_cast, range_cast

PRODUCT_KEY = ("offer_code", "version", "product_key")
RATE_KEY = ("offer_code", "version", "term_type", "term_key", "rate_code", "currency")
TERM_ATTRIBUTES = {
    "lease_contract_length": "LeaseContractLength",
    "offering_class": "OfferingClass",
    "purchase_option": "PurchaseOption",
}


def by_key(rows: DataFrame, *key: str) -> DataFrame:
    """The rows of each key together, in the session's number of partitions.

    Flattened rows repeat most of their text, so they take about thirty times
    more memory than their shuffled bytes. A given number of partitions keeps
    AQE from merging them by those bytes. With the rows in place, a following
    de-duplication sorts one partition, not all rows of an input split.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def restrict_offers(docs: DataFrame, offer_codes: Iterable[str] | None) -> DataFrame:
    """Keep documents of the given offer codes; the filter reaches the scan."""
    if offer_codes is None:
        return docs
    return docs.where(F.col("offerCode").isin(list(offer_codes)))


def products_explode(docs: DataFrame) -> DataFrame:
    """One row per product entry: offer, version, map key, sku, family, attributes.

    Not de-duplicated; see :func:`products_flat`.
    """
    exploded = docs.where(F.col("products").isNotNull()).select(
        F.col("offerCode").alias("offer_code"),
        F.col("version"),
        F.explode("products").alias("product_key", "product"),
    )
    return exploded.select(
        "offer_code",
        "version",
        "product_key",
        F.col("product.sku").alias("sku"),
        F.col("product.productFamily").alias("product_family"),
        F.col("product.attributes").alias("attributes"),
    )


def attributes_project(products: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Lift the named attributes to columns (``(attribute, column)`` pairs) and
    drop the attribute map. A missing attribute is NULL."""
    lifted = [F.col("attributes").getItem(src).alias(dst) for src, dst in spec]
    return products.select(*[c for c in products.columns if c != "attributes"], *lifted)


def products_flat(
    docs: DataFrame,
    offer_codes: Iterable[str] | None = None,
    attributes: Sequence[tuple[str, str]] | None = None,
    family_filter: Column | None = None,
) -> DataFrame:
    """One row per distinct (offer, version, product key).

    With ``attributes`` the named attributes become columns and the map is
    dropped before the de-duplicating shuffle, so only needed fields move.
    ``family_filter`` (over ``product_family``) is applied before the shuffle too.
    """
    products = products_explode(restrict_offers(docs, offer_codes))
    if family_filter is not None:
        products = products.where(family_filter)
    if attributes is not None:
        products = attributes_project(products, attributes)
    return by_key(products, *PRODUCT_KEY).dropDuplicates(list(PRODUCT_KEY))


def term_rows(
    docs: DataFrame,
    offer_codes: Iterable[str] | None = None,
    term_types: Iterable[str] | None = None,
    spread: int | None = None,
) -> DataFrame:
    """One row per term entry: offer, version, publication date, term type,
    SKU map key, term key and the term struct. Not de-duplicated.

    A whole document arriving as one row is unnested by one task. ``spread``
    redistributes the per-SKU rows round-robin over that many partitions
    before the deeper unnesting, so a single huge document uses every core;
    sharded input needs no spreading.
    """
    docs = restrict_offers(docs, offer_codes).where(F.col("terms").isNotNull())
    terms = F.col("terms")
    if term_types is not None:
        wanted = list(term_types)
        terms = F.map_filter(terms, lambda k, v: k.isin(wanted))
    head = [
        F.col("offerCode").alias("offer_code"),
        F.col("version"),
        F.col("publicationDate").alias("publication_date_text"),
    ]
    keep = ["offer_code", "version", "publication_date_text"]
    by_type = docs.select(*head, F.explode(terms).alias("term_type", "by_sku"))
    by_sku = by_type.select(*keep, "term_type", F.explode("by_sku").alias("sku_key", "by_key"))
    if spread:
        by_sku = by_sku.repartition(spread)
    return by_sku.select(
        *keep, "term_type", "sku_key", F.explode("by_key").alias("term_key", "term")
    )


def term_attributes_expand(terms: DataFrame) -> DataFrame:
    """Lift lease length, offering class and purchase option to columns; NULL
    when absent (always for on-demand terms)."""
    return terms.withColumns(
        {dst: F.col("term.termAttributes").getItem(src) for dst, src in TERM_ATTRIBUTES.items()}
    )


def price_dimensions_explode(terms: DataFrame) -> DataFrame:
    """One row per price dimension (rate) of each term, as ``rate_code, dim``."""
    return terms.select("*", F.explode("term.priceDimensions").alias("rate_code", "dim"))


def currency_explode(rates: DataFrame) -> DataFrame:
    """One row per currency of each rate, as ``currency, price``; nothing is
    converted."""
    return rates.select("*", F.explode("dim.pricePerUnit").alias("currency", "price"))


def rates_explode(terms: DataFrame) -> DataFrame:
    """Unnest each term's price dimensions and currencies into typed rows."""
    priced = currency_explode(price_dimensions_explode(term_attributes_expand(terms)))
    attrs = [F.col(dst) for dst in TERM_ATTRIBUTES]
    return priced.select(
        "offer_code",
        "version",
        "term_type",
        "term_key",
        "rate_code",
        "currency",
        "sku_key",
        F.col("term.sku").alias("sku"),
        F.col("term.offerTermCode").alias("offer_term_code"),
        iso_timestamp(F.col("term.effectiveDate")).alias("effective_date"),
        *attrs,
        F.col("dim.description").alias("price_description"),
        F.col("dim.unit").alias("unit"),
        range_cast(F.col("dim.beginRange")).alias("begin_range"),
        range_cast(F.col("dim.endRange")).alias("end_range"),
        price_cast(F.col("price")).alias("price_per_unit"),
    )


def rates_flat(
    docs: DataFrame,
    offer_codes: Iterable[str] | None = None,
    term_types: Iterable[str] | None = None,
    cluster_by: Sequence[str] | None = None,
    spread: int | None = None,
) -> DataFrame:
    """One typed price row per distinct (offer, version, term type, term key,
    rate code, currency). Orphan terms (without a product) are kept.
    ``spread`` is passed to :func:`term_rows` for inputs of whole documents.

    Prices and ranges are cast under ANSI mode, so a non-numeric value fails
    the job. The rows are hash-partitioned by the key before de-duplication, or
    by ``cluster_by``, a subset of it. Then they are also left sorted by those
    columns and the rest of the key, so a later window on them needs neither a
    second shuffle nor a second sort.
    """
    rates = rates_explode(term_rows(docs, offer_codes, term_types, spread=spread))
    if cluster_by is None:
        return by_key(rates, *RATE_KEY).dropDuplicates(list(RATE_KEY))
    rest = [c for c in RATE_KEY if c not in cluster_by]
    copies = Window.partitionBy(*cluster_by, *rest).orderBy(*rest)
    numbered = by_key(rates, *cluster_by).withColumn("copy", F.row_number().over(copies))
    return numbered.where(F.col("copy") == 1).drop("copy")


def rates_products_join(rates: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each price row to its product in the same offer and version.

    Inner equi-join on the terms' inner ``sku`` and the products' inner
    ``sku`` (not map keys): unpriced products and orphan terms drop out, NULL
    skus never match, and a SKU with two product entries gives two rows. AQE
    chooses a broadcast at run time when the product side is measured small,
    and splits skewed SKUs otherwise.
    """
    return rates.join(products, ["offer_code", "version", "sku"], "inner")
