"""Readers for the raw league tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("ball_by_ball", "match_info", "player_roster", "team_info", "name_aliases", "fan_questions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet``; any Hadoop-compatible root works."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class League:
    """Lazy handles on the raw tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def balls(self) -> DataFrame:
        return self.table("ball_by_ball")

    @property
    def matches(self) -> DataFrame:
        return self.table("match_info")

    @property
    def roster(self) -> DataFrame:
        return self.table("player_roster")

    @property
    def teams(self) -> DataFrame:
        return self.table("team_info")

    @property
    def aliases(self) -> DataFrame:
        return self.table("name_aliases")

    @property
    def questions(self) -> DataFrame:
        return self.table("fan_questions")

    @property
    def embeddings(self) -> DataFrame:
        return self.table("embeddings")
