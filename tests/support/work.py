"""Collect Spark stage metrics for a block of code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class WorkMetrics:
    """Row counts summed across stages. A batch of cached rows counts as one row read."""

    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def work_of(spark):
    """Yield a ``WorkMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Ignore evicted stages; in a long-running session, Spark evicts skipped stages first.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
