"""Declared input schemas of the vendor price feeds.

Price feeds are nested documents. They are always read under these explicit
schemas: inferring one would turn every SKU of an offer into a struct field.
Field names keep the feeds' spelling and letter case.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# One AWS offer document, or one shard of it: the header plus a slice of either
# its products section or one term type of its terms section.
OFFER_DOC_DDL = """
formatVersion STRING, disclaimer STRING, offerCode STRING, version STRING, publicationDate STRING,
products MAP<STRING, STRUCT<sku: STRING, productFamily: STRING, attributes: MAP<STRING, STRING>>>,
terms MAP<STRING, MAP<STRING, MAP<STRING, STRUCT<
  offerTermCode: STRING, sku: STRING, effectiveDate: STRING,
  termAttributes: MAP<STRING, STRING>,
  priceDimensions: MAP<STRING, STRUCT<
    rateCode: STRING, description: STRING, beginRange: STRING, endRange: STRING, unit: STRING,
    pricePerUnit: MAP<STRING, STRING>, appliesTo: ARRAY<STRING>>>>>>>
"""

# The AWS offer index: offer code -> relative URLs of its versions.
OFFER_INDEX_DDL = """
formatVersion STRING, disclaimer STRING, publicationDate STRING,
offers MAP<STRING, STRUCT<offerCode: STRING, versionIndexUrl: STRING, currentVersionUrl: STRING,
  currentRegionIndexUrl: STRING>>
"""

# One Azure rate card, or one shard of it. Offer terms stay raw JSON text.
RATE_CARD_DDL = """
Currency STRING, Locale STRING, IsTaxIncluded BOOLEAN, OfferTerms ARRAY<STRING>,
Meters ARRAY<STRUCT<
  MeterId: STRING, MeterName: STRING, MeterCategory: STRING, MeterSubCategory: STRING,
  MeterRegion: STRING, MeterStatus: STRING, Unit: STRING, EffectiveDate: STRING,
  MeterRates: MAP<STRING, DECIMAL(20,10)>, IncludedQuantity: DOUBLE>>
"""

# The infrastructure intake sheet: eleven text columns, in sheet order.
INTAKE_COLUMNS = (
    "infra_disposition",
    "sku_azure",
    "sku_aws",
    "sku_gcp",
    "on_prem_database_name",
    "aws_database_name",
    "aws_database_instance",
    "azure_database_name",
    "azure_database_instance",
    "gcp_database_name",
    "gcp_database_instance",
)
INTAKE_DDL = ", ".join(f"{c} STRING" for c in INTAKE_COLUMNS)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S = StringType()
_ATTRS = MapType(_S, _S, True)

PRICE_DIMENSION_TYPE = _struct(
    ("rateCode", _S),
    ("description", _S),
    ("beginRange", _S),
    ("endRange", _S),
    ("unit", _S),
    ("pricePerUnit", _ATTRS),
    ("appliesTo", ArrayType(_S, True)),
)
TERM_TYPE = _struct(
    ("offerTermCode", _S),
    ("sku", _S),
    ("effectiveDate", _S),
    ("termAttributes", _ATTRS),
    ("priceDimensions", MapType(_S, PRICE_DIMENSION_TYPE, True)),
)
PRODUCT_TYPE = _struct(("sku", _S), ("productFamily", _S), ("attributes", _ATTRS))

OFFER_DOC_SCHEMA = _struct(
    ("formatVersion", _S),
    ("disclaimer", _S),
    ("offerCode", _S),
    ("version", _S),
    ("publicationDate", _S),
    ("products", MapType(_S, PRODUCT_TYPE, True)),
    ("terms", MapType(_S, MapType(_S, MapType(_S, TERM_TYPE, True), True), True)),
)
OFFER_INDEX_SCHEMA = _struct(
    ("formatVersion", _S),
    ("disclaimer", _S),
    ("publicationDate", _S),
    (
        "offers",
        MapType(
            _S,
            _struct(
                ("offerCode", _S),
                ("versionIndexUrl", _S),
                ("currentVersionUrl", _S),
                ("currentRegionIndexUrl", _S),
            ),
            True,
        ),
    ),
)
METER_TYPE = _struct(
    ("MeterId", _S),
    ("MeterName", _S),
    ("MeterCategory", _S),
    ("MeterSubCategory", _S),
    ("MeterRegion", _S),
    ("MeterStatus", _S),
    ("Unit", _S),
    ("EffectiveDate", _S),
    ("MeterRates", MapType(_S, DecimalType(20, 10), True)),
    ("IncludedQuantity", DoubleType()),
)
RATE_CARD_SCHEMA = _struct(
    ("Currency", _S),
    ("Locale", _S),
    ("IsTaxIncluded", BooleanType()),
    ("OfferTerms", ArrayType(_S, True)),
    ("Meters", ArrayType(METER_TYPE, True)),
)
INTAKE_SCHEMA = _struct(*((c, _S) for c in INTAKE_COLUMNS))
