"""Helpers for collecting a job's scan, shuffle and memory metrics from Spark's in-process status stores."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import SparkSession

from ebbtide.sources import folders, formats


@dataclass
class ExecutionMetrics:
    """Output row counts of the executed scan and aggregate plan nodes, and the number of file system calls."""

    steps: list[tuple[str, int]] = field(default_factory=list)
    file_system_calls: int = 0

    def matching(self, pattern: str) -> list[int]:
        """Return the output row count of each plan node whose description matches `pattern`."""
        return [
            row_count
            for description, row_count in self.steps
            if re.search(pattern, description)
        ]


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect execution metrics for the block, populated on exit. Each loaded folder counts as a file system call."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_execution_id = status_store.executionsList().last().executionId()
    metrics = ExecutionMetrics()
    with patch.object(folders, "locate", wraps=folders.locate) as locate_spy:
        with patch.object(formats, "load", wraps=formats.load) as load_spy:
            yield metrics
    listener_bus.waitUntilEmpty()
    metrics.file_system_calls = locate_spy.call_count + sum(
        len(call.args[1]) for call in load_spy.call_args_list
    )
    for execution_id in range(
        baseline_execution_id + 1,
        status_store.executionsList().last().executionId() + 1,
    ):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString(";"),
            )
        )
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(("Scan parquet", "HashAggregate")):
                rows_metric = next(
                    metric
                    for metric in as_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                metrics.steps.append(
                    (
                        node.desc(),
                        int(
                            metric_values.get(
                                str(rows_metric.accumulatorId()), "0"
                            ).replace(",", "")
                        ),
                    )
                )


@dataclass
class StageMetrics:
    """Shuffle records written per stage, and the highest peak execution memory of any task, in bytes."""

    shuffled_rows: list[int] = field(default_factory=list)
    task_memory: int = 0


@contextmanager
def load_of(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect shuffle and task memory metrics for the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = [
            task
            for task in as_list(status_store.taskList(stage_id, 0, 1000))
            if task.status() == "SUCCESS"
        ]
        task_metrics = [task.taskMetrics().get() for task in tasks]
        metrics.shuffled_rows.append(
            sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics)
        )
        metrics.task_memory = max(
            [
                metrics.task_memory,
                *(task.peakExecutionMemory() for task in task_metrics),
            ]
        )
