"""Small invented offer documents, rate cards and intake rows for tests.

All names, SKUs, prices and dates here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from ratebook.schemas import INTAKE_COLUMNS, INTAKE_SCHEMA, OFFER_DOC_SCHEMA, RATE_CARD_SCHEMA


def dim(rate_code, prices, unit="Hrs", begin="0", end="Inf", description="made-up rate"):
    return {
        "rateCode": rate_code,
        "description": description,
        "beginRange": begin,
        "endRange": end,
        "unit": unit,
        "pricePerUnit": prices,
        "appliesTo": [],
    }


def term(sku, code, dims, attributes=None, effective="2026-01-01T00:00:00Z"):
    key = f"{sku}.{code}"
    return key, {
        "offerTermCode": code,
        "sku": sku,
        "effectiveDate": effective,
        "termAttributes": attributes or {},
        "priceDimensions": {d["rateCode"]: d for d in dims},
    }


def product(sku, family, **attributes):
    return sku, {"sku": sku, "productFamily": family, "attributes": attributes}


def product_shard(offer, version, products, published="2026-01-10T00:00:00Z"):
    return {
        "formatVersion": "v1.0",
        "disclaimer": "made up",
        "offerCode": offer,
        "version": version,
        "publicationDate": published,
        "products": dict(products),
        "terms": None,
    }


def term_shard(offer, version, term_type, terms_by_sku, published="2026-01-10T00:00:00Z"):
    """``terms_by_sku``: {sku: [(term_key, term), ...]}"""
    return {
        "formatVersion": "v1.0",
        "disclaimer": "made up",
        "offerCode": offer,
        "version": version,
        "publicationDate": published,
        "products": None,
        "terms": {term_type: {sku: dict(ts) for sku, ts in terms_by_sku.items()}},
    }


def docs_df(spark, shards):
    return spark.createDataFrame(shards, OFFER_DOC_SCHEMA)


def meter(meter_id, name, category, rates, unit="1 Hour", region="Made-up Region", sub="", status="Active"):
    return {
        "MeterId": meter_id,
        "MeterName": name,
        "MeterCategory": category,
        "MeterSubCategory": sub,
        "MeterRegion": region,
        "MeterStatus": status,
        "Unit": unit,
        "EffectiveDate": "2026-01-01T00:00:00Z",
        "MeterRates": {k: Decimal(str(v)) for k, v in rates.items()},
        "IncludedQuantity": 0.0,
    }


def card(meters, offer_terms=(), currency="USD"):
    return {
        "Currency": currency,
        "Locale": "en-US",
        "IsTaxIncluded": False,
        "OfferTerms": None if offer_terms is None else list(offer_terms),
        "Meters": meters,
    }


def cards_df(spark, cards):
    return spark.createDataFrame(cards, RATE_CARD_SCHEMA)


def intake_df(spark, rows):
    full = [tuple(r.get(c) for c in INTAKE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, INTAKE_SCHEMA)
