"""Publishing a small result again and again, so that readers always find a complete one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farelens.session import hadoop_path

# Complete versions that stay for readers that have just opened them.
KEPT_VERSIONS = 3


def complete_versions(spark: SparkSession, result_uri: str) -> list[str]:
    """Folder names of the complete versions, oldest first."""
    marks, files = hadoop_path(spark, f"{result_uri.rstrip('/')}/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in files.globStatus(marks) or [])


class Publisher:
    """Writes every version of a result to a folder of its own under ``result_uri``.

    A version counts once Spark has marked its folder as complete. The older
    versions that this publisher wrote itself are removed.
    """

    def __init__(self, result_uri: str):
        self.result_uri = result_uri.rstrip("/")
        self.written: list[str] = []

    def publish(self, result: DataFrame) -> None:
        spark = result.sparkSession
        earlier = complete_versions(spark, self.result_uri)
        number = int(earlier[-1].split("-")[0]) + 1 if earlier else 0
        folder = f"{self.result_uri}/{number:012d}-{uuid.uuid4().hex}"
        result.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
        self.written.append(folder)
        while len(self.written) > KEPT_VERSIONS:
            path, files = hadoop_path(spark, self.written.pop(0))
            files.delete(path, True)


def read_published(spark: SparkSession, result_uri: str) -> DataFrame:
    """The latest complete version of a published result."""
    versions = complete_versions(spark, result_uri)
    if not versions:
        raise FileNotFoundError(f"nothing has been published under {result_uri} yet")
    return spark.read.parquet(f"{result_uri.rstrip('/')}/{versions[-1]}")
