"""Lazy access to the tables of one input folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.user_agents import Rule, load_rules
from clickstar.operators import dimensions, events
from clickstar.sources.tables import read_table
from clickstar.sources.topic import read_records, spread

RULES_TABLE = "ua_rules"


class Inputs:
    """The topic, the user-agent rules and the stored warehouse tables of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def records(self) -> DataFrame:
        return spread(read_records(self.spark, self.folder))

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.table(RULES_TABLE))

    def views(self, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """De-duplicated product views of the whole topic taken as one batch."""
        return events.batch_views(self.records, fields=fields, keep=keep)

    def agents(self, views: DataFrame | None = None) -> DataFrame:
        """The user-agent dimension of the batch (distinct agents with labels)."""
        views = self.views(fields=["user_agent"]) if views is None else views
        return dimensions.dim_user_agent(views, self.rules)
