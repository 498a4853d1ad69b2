"""Test helpers for inspecting physical plans and shuffle metrics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import scoped_settings

_SLOW_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def assert_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join, Python UDF or CollectLimit."""
    assert not re.findall(_SLOW_OPERATOR_PATTERN, get_physical_plan(df))


@contextmanager
def before_each_write(spark: SparkSession, callback) -> Iterator[None]:
    """Call ``callback`` with each DataFrame that is about to be written, in any thread."""
    df_class = type(spark.range(0))
    original_getter = df_class.write.fget

    def patched_write(df: DataFrame):
        callback(df)
        return original_getter(df)

    with patch.object(df_class, "write", property(patched_write)):
        yield


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    with before_each_write(spark, lambda df: plans.append(get_physical_plan(df))):
        yield plans


def _collect_stage_metrics(spark: SparkSession, action) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = int(str(jvm_context.dagScheduler().nextStageId()))
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(
        first_stage_id, int(str(jvm_context.dagScheduler().nextStageId()))
    )
    tracked_ids = (
        stage_id
        for stage_id in stage_ids
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]


def measure_shuffle_rows(spark: SparkSession, action) -> int:
    """Run ``action`` and return the total shuffle records written across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_peak_shuffle_rows_per_task(spark: SparkSession, action) -> float:
    """Run ``action`` and return the highest per-stage mean of shuffle records written per task."""
    return max(
        stage.shuffleWriteRecords() / max(1, stage.numTasks())
        for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action) -> int:
    """Run ``action`` and return the total shuffle bytes written across its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )
