"""Session settings and shared working folders.

Jobs that write intermediate tables, stream checkpoints or sinks put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that any
executor can read them back and a lost executor never loses state. A local
temporary folder is used only when the session names none, as in unit tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc


def use_utc(spark: SparkSession) -> None:
    """All date and hour boundaries in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables, sinks and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only when neither is set, a fresh local folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cargobay-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    path = f"{shared_root(spark)}/cargobay/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def to_utc(ts: str | datetime) -> datetime:
    """Parse an ``as_of`` parameter into an aware UTC datetime."""
    if isinstance(ts, datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=UTC)
    value = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=UTC)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``cargobay`` importable by Python workers (once per SparkContext).

    Jobs that decode bytes on executors call this before planning their
    Python stage; the package folder is zipped on the driver and registered
    with ``addPyFile``, which Spark distributes to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cargobay-pkg-"), "cargobay.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


# Settings for large inputs: many shuffle partitions that adaptive execution
# coalesces to ~128 MiB, skewed join partitions split, and stream state kept
# in RocksDB so that catalogue state can exceed executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, overwrite: bool = False) -> dict[str, str]:
    """Apply ``SCALE_SETTINGS`` where the session has no value of its own; returns what was set.

    Opt-in: jobs never change these themselves. The state store provider
    only takes effect for streams started with a new checkpoint.
    """
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        current = spark.conf.get(key, None)
        if overwrite or current is None:
            try:
                spark.conf.set(key, value)
                applied[key] = value
            except Exception:  # a static setting of a running session stays as it is
                continue
    return applied
