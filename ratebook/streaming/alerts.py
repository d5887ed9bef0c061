"""Price-change alerts as offer shards stream in.

An alert is a price that moved by more than ``threshold`` (relative) from the
same rate key's price in the offer's previous version, or whose old price was
zero. Versions may arrive late, so the stream keeps every (rate key, version,
price) seen plus each version's publication time, and emits an alert only
once both versions of its pair are settled: published no later than the
offer's newest publication minus ``lateness``. :func:`flush_alerts` settles
everything when a stream is drained. Alerts already in the sink are never
written again, and none is withdrawn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ratebook.functions.pricing import iso_timestamp
from ratebook.operators.offers import rates_flat
from ratebook.plans.history import RATE_KEY5
from ratebook.plans.store import Replacement, SliceStore

ALERT_COLUMNS = (
    *RATE_KEY5, "version", "previous_version", "old_price", "new_price", "change_ratio",
)
ALERT_KEY = (*RATE_KEY5, "previous_version", "version")


class AlertState(SliceStore):
    """Rates and versions seen so far, and the alert sink in ``<path>/alerts``."""

    def alerts(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/alerts")
        except AnalysisException:
            return None

    def merge_docs(self, docs: DataFrame, label: str) -> set[int]:
        """Unite a batch of shards with what is stored of the same offers; returns
        the slices that changed."""
        rates = rates_flat(docs).select(*RATE_KEY5, "version", "price_per_unit")
        versions = docs.groupBy(F.col("offerCode").alias("offer_code"), "version").agg(
            F.max(iso_timestamp(F.col("publicationDate"))).alias("publication_date")
        )
        slices = self.touched(versions, "offer_code")
        rates = self.with_stored("rates", rates, slices).dropDuplicates([*RATE_KEY5, "version"])
        versions = self.with_stored("versions", versions, slices).groupBy("offer_code", "version").agg(
            F.max("publication_date").alias("publication_date")
        )
        self.commit(label, {
            "rates": Replacement(rates, "offer_code", slices),
            "versions": Replacement(versions, "offer_code", slices),
        })
        return slices


def settled_changes(
    rates: DataFrame, versions: DataFrame, threshold: float, lateness: dt.timedelta | None
) -> DataFrame:
    """Alerts whose two versions are both settled: at least ``lateness`` older than
    their offer's newest version. ``lateness=None`` settles all."""
    by_offer = Window.partitionBy("offer_code").orderBy("version")
    ordered = versions.withColumn("previous_version", F.lag("version").over(by_offer))
    if lateness is None:
        ordered = ordered.withColumn("settled", F.lit(True))
    else:
        newest = F.max("publication_date").over(Window.partitionBy("offer_code"))
        settled = F.col("publication_date") <= newest - F.lit(lateness)
        ordered = ordered.withColumn("settled", F.coalesce(settled, F.lit(False)))
    prev_settled = F.lag("settled").over(by_offer)
    pairs = ordered.withColumn("pair_settled", F.col("settled") & F.coalesce(prev_settled, F.lit(False)))
    w = Window.partitionBy(*RATE_KEY5).orderBy("version")
    stepped = rates.select(
        *RATE_KEY5, "version",
        F.col("price_per_unit").alias("new_price"),
        F.lag("version").over(w).alias("held_before"),
        F.lag("price_per_unit").over(w).alias("old_price"),
    )
    joined = stepped.join(
        pairs.select("offer_code", "version", "previous_version", "pair_settled"),
        ["offer_code", "version"],
    )
    ratio = F.when(F.col("old_price") != 0, F.col("new_price").cast("double") / F.col("old_price").cast("double"))
    changes = joined.where(
        F.col("pair_settled")
        & (F.col("held_before") == F.col("previous_version"))
        & (F.col("old_price") != F.col("new_price"))
    ).withColumn("change_ratio", ratio)
    moved = (
        F.col("change_ratio").isNull()
        | (F.col("change_ratio") > F.lit(1.0 + threshold))
        | (F.col("change_ratio") < F.lit(1.0 - threshold))
    )
    return changes.where(moved).select(*ALERT_COLUMNS)


def _emit(state: AlertState, alerts: DataFrame) -> None:
    emitted = state.alerts()
    if emitted is not None:
        alerts = alerts.join(emitted.select(*ALERT_KEY), list(ALERT_KEY), "left_anti")
    alerts.write.mode("append").parquet(f"{state.path}/alerts")


def start_price_alerts(
    shards: DataFrame,
    state_path: str,
    checkpoint_location: str,
    threshold: float = 0.1,
    lateness: dt.timedelta | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the alert stream over offer shards. Each batch is merged into the
    stored prices of its offers; alerts already in the sink are skipped, so a
    replay after a stop repeats none.

    A version may always arrive between two others and change which prices
    follow each other. By default every alert is therefore held until
    ``flush_alerts`` is called on the drained stream. With ``lateness``, alerts
    go out once both versions are that much older than their offer's newest; a
    version that arrives later than that can make them wrong."""

    state = AlertState(shards.sparkSession, state_path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        slices = state.merge_docs(batch, f"batch-{epoch_id}")
        rates, versions = state.read("rates", slices), state.read("versions", slices)
        if lateness is not None and rates is not None:
            _emit(state, settled_changes(rates, versions, threshold, lateness))

    writer = shards.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint_location
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush_alerts(spark: SparkSession, state_path: str, threshold: float = 0.1) -> DataFrame:
    """Emit every remaining alert as if all versions were settled (for a drained
    stream) and return the whole sink."""
    state = AlertState(spark, state_path)
    rates, versions = state.read("rates"), state.read("versions")
    if rates is not None and versions is not None:
        _emit(state, settled_changes(rates, versions, threshold, None))
    alerts = state.alerts()
    if alerts is None:
        return spark.createDataFrame([], _alert_schema())
    return alerts.select(*ALERT_COLUMNS)


def _alert_schema() -> str:
    return (
        "offer_code STRING, term_type STRING, term_key STRING, rate_code STRING, currency STRING, "
        "version STRING, previous_version STRING, old_price DECIMAL(20,10), "
        "new_price DECIMAL(20,10), change_ratio DOUBLE"
    )
