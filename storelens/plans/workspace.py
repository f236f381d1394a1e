"""Where jobs write when the caller names no folder.

Jobs that write tables, exports or checkpoints need a folder every executor
can reach. When the caller passes none, a fresh folder is made under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), one per call,
so runs never overwrite each other. ``run_stages`` submits jobs that do not
depend on each other side by side.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from storelens.sources import fs


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When none is set and Spark runs in local mode (one machine, so a local
    folder is shared by every executor thread), a fresh temporary folder is
    made and set as the session's checkpoint folder. On a cluster an unset
    folder is an error: a machine-local path would not be seen by executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        found = spark.sparkContext.getCheckpointDir()
        configured = found if found else None
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors, "
            "or pass explicit output folders to the job"
        )
    return configured


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of ``name`` under the shared folder."""
    return fs.join(shared_dir(spark), "storelens", f"{name}-{uuid.uuid4().hex[:12]}")


def settle(frame: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared checkpoint folder,
    so later steps neither repeat the work nor depend on one executor."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def run_stages(stages: dict[str, Callable[[], Any]], parallel: int = 4) -> dict[str, Any]:
    """Run independent stages from up to ``parallel`` threads and return their
    results by name. The first failure is raised after the others finish."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(stage) for name, stage in stages.items()}
    return {name: future.result() for name, future in futures.items()}
