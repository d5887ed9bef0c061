"""Session helpers: building a session for local runs and reaching the shared
checkpoint folder that jobs use to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings ratebook relies on. ANSI mode makes a malformed price or range fail
# the job instead of silently becoming NULL; AQE re-plans joins and splits
# skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "ratebook",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ratebook's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the cluster names it.

    Reads the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting. On a cluster it raises if neither is set: a machine-local
    fallback would not survive the loss of an executor. A session in local
    mode runs every task on one machine, so there a fresh temporary folder is
    taken instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        import tempfile

        configured = tempfile.mkdtemp(prefix="ratebook-checkpoints-")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back, so later actions see exactly the same rows and lineage
    is cut (a lost executor recomputes nothing upstream)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_compressed(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, for rows full of text that repeats itself: they
    are stored as compressed columns, in a small part of the space. They come
    back in no given order."""
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
