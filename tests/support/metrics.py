"""Collect Spark input, output and shuffle metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def track_row_metrics(spark):
    """Yield a Counter that is populated with the block's Spark metrics on exit.

    `read`, `written` and `shuffled` are row counts. `shuffled_bytes` is the shuffle write size,
    and `moved_bytes` is the total number of bytes shuffled, spilled or written.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they have read no data.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(shuffled=stage.shuffleWriteRecords())
            stored_bytes = stage.diskBytesSpilled() + stage.outputBytes()
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
            metrics.update(moved_bytes=stage.shuffleWriteBytes() + stored_bytes)
