"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}
#: So many independent parts of a job run at once.
SIDE_BY_SIDE = 5


def build_session(app: str = "terrapanel", master: str | None = None, partitions: int = 8) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint folder, else ``spark.checkpoint.dir``. A local
    session with neither gets a fresh temporary folder; a cluster session raises,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    conf = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = sc.applicationId
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="terrapanel-")
        conf = _LOCAL_DIRS[key]
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the work folder, unique to this run."""
    base = work_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` under the shared checkpoint folder and cut its lineage.

    Used where a compact intermediate (one row per area, say) feeds several
    global computations: it is computed once, survives executor loss, and later
    plans start from the written table instead of the whole upstream plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, parts: Iterable[Callable[[], Any]]) -> list:
    """The results of independent functions, in their order.

    They run in threads, so one part's Spark jobs use the cores that another leaves
    idle between or at the end of its stages.
    """
    work_dir(spark)
    inheriting = inheritable_thread_target(spark)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return [started.result() for started in [pool.submit(inheriting(part)) for part in parts]]
