"""Simulate executor loss by dropping shuffle output while jobs are running."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once per job in the block to force stage retries.

    Raises ``AssertionError`` if no stage was retried.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    finished = threading.Event()
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_output() -> None:
        seen_job_ids: set[int] = set()
        while not finished.wait(0.01):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    sc.setLocalProperty(_JOB_GROUP_KEY, job_group)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            finished.set()
            sc.setLocalProperty(_JOB_GROUP_KEY, None)
    future.result()

    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"
