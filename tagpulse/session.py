"""Session construction and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder that
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent on a local master do we create a private folder; on a cluster an
unset checkpoint folder is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tagpulse session wants: UTC clock, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for pandas exchange, and
# streaming state in RocksDB (off-heap, spills to disk) since the ingest
# stream remembers every post_id it has seen.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tagpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tagpulse's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings tagpulse relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs in local mode, a private folder is created
    and registered; on a cluster this raises instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return str(sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tagpulse needs a shared folder "
            "for checkpoints and intermediate tables on a cluster")
    folder = tempfile.mkdtemp(prefix="tagpulse-checkpoints-")
    sc.setCheckpointDir(folder)
    return str(sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tagpulse/{name}-{uuid.uuid4().hex[:12]}"
