"""Spark session setup, the shared work folder, and concurrent job execution."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ferryline.errors import FerrylineError
from ferryline.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs build many plans, and streaming queries rebuild the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_PACKAGE_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str = "ferryline") -> SparkSession:
    """Get or create a CLI job's session. Master, resources and paths come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and work tables, below the one ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise FerrylineError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="ferryline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was submitted with the job or already added."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _PACKAGE_LOCK:
        already_added = any(
            name.rpartition("/")[2].startswith(package_dir.name)
            for name in sc.listFiles
        )
        if already_added or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{make_work_path(spark, package_dir.name)}.zip"
        files.write_bytes_atomic(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``job`` to the items concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)
