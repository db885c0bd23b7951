"""Helpers for measuring a job's shuffle volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Synthetic incompressible text, so the payload column dominates each row's shuffle size.
PAYLOAD_BYTES = 4096
PAYLOAD_EXPR = "array_join(transform(sequence(1, 32), n -> sha2(concat(id, ':', n), 512)), '') AS note"


def count_payload_shuffles(
    spark: SparkSession, row_count: int, job: Callable[[], object]
) -> int:
    """Run ``job`` and return how many times it shuffles ``row_count`` rows of ``PAYLOAD_EXPR``."""
    sc = spark.sparkContext
    job_group = f"shuffles-{uuid.uuid4().hex}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    shuffle_bytes = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
    return round(shuffle_bytes / (row_count * PAYLOAD_BYTES))
