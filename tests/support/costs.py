"""Collect Spark task metrics during a test."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def costs(spark):
    """Yield a counter of metrics for the Spark jobs run inside the block.

    It is populated on exit with ``shuffled_rows``, ``shuffled_bytes``, ``memory_bytes`` and
    ``tasks``.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                memory_bytes=stage.peakExecutionMemory(),
                tasks=stage.numCompleteTasks(),
            )
    assert metrics["tasks"]
