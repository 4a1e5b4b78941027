"""Helpers for running an operator as a series of steps that each materialise a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weekmart.scratch import Workspace
from weekmart.session import temporary_settings


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in which shuffle files are deleted after each step instead of at garbage collection."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with Workspace(spark) as workspace, temporary_settings(spark, shuffle_cleanup_conf):
        yield workspace


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, regardless of its current size.

    Spark would otherwise choose the join strategy by compressed size, which is a poor estimate of memory use.
    """
    return df.hint("merge")
