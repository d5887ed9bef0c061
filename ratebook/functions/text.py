"""Column functions that normalise names, units and sizes in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the intake sheet adds to Azure names that are no longer sold.
EXPIRED_SUFFIX = " - Expired"


def strip_whitespace(c: Column) -> Column:
    """Remove every white-space character (``Compute Instance (bare metal)`` ->
    ``ComputeInstance(baremetal)``)."""
    return F.regexp_replace(c, r"\s+", "")


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def unit_key(unit: Column) -> Column:
    """Spelling-insensitive unit: lower case without ``-``, ``/`` or white space,
    and a spelled-out month shortened (``GB-Mo`` and ``GB-month`` both give
    ``gbmo``)."""
    stripped = F.regexp_replace(F.lower(unit), r"[-/\s]", "")
    return F.regexp_replace(stripped, r"nth$", "")


def whole_number_int(text: Column) -> Column:
    """Text such as ``8`` as INT; NULL unless it is a whole number."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def gib_amount(text: Column) -> Column:
    """The number before `` GiB`` (``1,952 GiB`` -> 1952.0); NULL otherwise."""
    number = F.regexp_extract(text, r"^([0-9][0-9,]*(\.[0-9]+)?) GiB$", 1)
    return F.when(number != F.lit(""), F.regexp_replace(number, ",", "").try_cast("double"))
