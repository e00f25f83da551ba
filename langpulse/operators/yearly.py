"""Stored tables of which one year can be replaced while all other years' files stay as they are.

A table is a folder of numbered deliveries. The first holds every year; each later one
holds the years that it replaces::

    commits/v=00000000/year=2014/...    the whole table
    commits/v=00000001/year=2015/...    a corrected 2015

Readers take each year from its newest committed delivery. A delivery counts once Spark has
committed it (``_SUCCESS`` exists), so after a stop midway the table still holds the year as
it was before. Replaced files stay on disk for readers that have already started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.sources import sinks


class YearlyTable:
    """A Parquet table under ``path``, partitioned by its column ``year``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _folders(self, path: str, prefix: str) -> list[str]:
        fs, hpath = sinks.hadoop_path(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return sorted(name for name in names if name.startswith(prefix))

    def _next_delivery(self) -> str:
        """A folder that no earlier delivery, finished or not, has used."""
        used = self._folders(self.path, "v=")
        return f"{self.path}/v={int(used[-1][2:]) + 1 if used else 0:08d}"

    def year_folders(self) -> dict[str, str]:
        """The folder that now holds each year, keyed by its name (``year=2015``)."""
        current: dict[str, str] = {}
        for delivery in self._folders(self.path, "v="):
            folder = f"{self.path}/{delivery}"
            years = {year: f"{folder}/{year}" for year in self._folders(folder, "year=")}
            if sinks.is_complete(self.spark, folder):
                current = years
            else:
                current |= {year: path for year, path in years.items() if sinks.is_complete(self.spark, path)}
        return current

    def read(self) -> DataFrame:
        """All years; a filter on ``year`` reads only the folders of those years."""
        folders = list(self.year_folders().values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.schema.names)

    def write(self, rows: DataFrame) -> None:
        """Replace the whole table. Small years get one file; Spark spreads large ones over several tasks."""
        sinks.write_table(rows.select(*self.schema.names).hint("rebalance", F.col("year")), self._next_delivery(), partition_by=["year"])

    def replace_year(self, rows: DataFrame, year: int) -> None:
        """Put the rows of ``year`` in place of the stored ones; other years in ``rows`` are ignored."""
        sinks.write_table(rows.where(F.col("year") == year).select(*self.schema.names).drop("year"),
                          f"{self._next_delivery()}/year={year}")
