"""Unnesting Azure rate cards into meter rows.

A rate card holds an array of meters; each meter carries a ``tier threshold ->
rate`` map. Cards arrive as shards and may be delivered twice, and a meter can
repeat inside a card, so catalog rows are de-duplicated on (currency, meter id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.pricing import base_rate, iso_timestamp

METER_KEY = ("currency", "meter_id")

# Meter fields lifted to columns, as (feed field, column).
METER_FIELDS = (
    ("MeterId", "meter_id"),
    ("MeterName", "meter_name"),
    ("MeterCategory", "meter_category"),
    ("MeterSubCategory", "meter_sub_category"),
    ("MeterRegion", "meter_region"),
    ("MeterStatus", "meter_status"),
    ("Unit", "unit"),
)


def meters_explode(cards: DataFrame, zip_offer_terms: bool = False) -> DataFrame:
    """One row per meter entry with the card's currency, as ``currency, meter``.

    With ``zip_offer_terms`` the meters are paired by position with the card's
    offer terms first, up to the longer array: a card whose offer terms are
    NULL yields nothing, and positions beyond the meters give a NULL meter.
    """
    if zip_offer_terms:
        zipped = F.arrays_zip(F.col("Meters"), F.col("OfferTerms"))
        return cards.select(
            F.col("Currency").alias("currency"), F.explode(zipped).alias("pair")
        ).select("currency", F.col("pair.Meters").alias("meter"))
    return cards.select(F.col("Currency").alias("currency"), F.explode("Meters").alias("meter"))


def meter_project(meters: DataFrame) -> DataFrame:
    """Lift the descriptive meter fields, the effective date and the base rate."""
    return meters.select(
        "currency",
        *[F.col(f"meter.{src}").alias(dst) for src, dst in METER_FIELDS],
        iso_timestamp(F.col("meter.EffectiveDate")).alias("effective_date"),
        base_rate(F.col("meter.MeterRates")).alias("price_per_unit"),
    )


def meters_flat(cards: DataFrame, category: str | None = None) -> DataFrame:
    """One row per distinct (card currency, meter id), optionally of one
    category (exact match). Repeated meter entries count once."""
    meters = meter_project(meters_explode(cards))
    if category is not None:
        meters = meters.where(F.col("meter_category") == F.lit(category))
    return meters.dropDuplicates(list(METER_KEY))
