"""Helpers for configuring test Spark sessions and capturing stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyworks.operators.skew import HOT_ROWS_SETTING
from tallyworks.sinks.pruning import SMALL_TABLE_SETTING

# Force the plans used for large, skewed inputs: lower the hot-key threshold to three rows,
# treat no table as small, and disable partition coalescing.
SKEW_PLAN_SETTINGS = {
    HOT_ROWS_SETTING: "3",
    SMALL_TABLE_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session whose settings do not affect other threads."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_attempts = map(
        scala_sc.statusStore().lastStageAttempt,
        {id for job in jobs for id in job.stageIds},
    )
    stages.extend(stage for stage in stage_attempts if stage.numCompleteTasks())
