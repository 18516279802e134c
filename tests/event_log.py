"""Collect task I/O metrics by running Spark in a subprocess with event logging enabled."""

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from tests.support import local_session

_LABEL = "measured.as"


class Task(NamedTuple):
    job: int
    rows_read: int
    rows_shuffled_in: int
    rows_written: int


@contextmanager
def measured_as(spark, name: str):
    """Label the jobs and streaming queries started within this context with `name`."""
    spark.sparkContext.setLocalProperty(_LABEL, name)
    yield
    spark.sparkContext.setLocalProperty(_LABEL, None)


def measure(work: Callable, folder: Path, settings: dict) -> dict[str, list[Task]]:
    """Run `work(spark, folder)` and return its task metrics, grouped by `measured_as` label."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(_run_logged, work, folder, settings).result()

    (log_path,) = (folder / "log").glob("local-*")
    job_by_stage = {}
    tasks_by_label = defaultdict(list)
    for event in map(json.loads, log_path.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            job_by_stage |= dict.fromkeys(event["Stage IDs"], event)
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            job = job_by_stage[event["Stage ID"]]
            metrics = event["Task Metrics"]
            task = Task(
                job["Job ID"],
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Output Metrics"]["Records Written"],
            )
            tasks_by_label[job["Properties"].get(_LABEL)].append(task)
    return dict(tasks_by_label)


def _run_logged(work: Callable, folder: Path, settings: dict) -> None:
    (folder / "log").mkdir()
    config_overrides = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": str(folder / "log"),
        "spark.eventLog.compress": False,
        "spark.eventLog.rolling.enabled": False,
    }
    spark = local_session(settings | config_overrides)
    work(spark, folder)
    spark.stop()
