"""Reading the source tables with their declared schemas.

:class:`SourceTables` reads one Parquet dataset per table under a base folder
(``<base>/<name>.parquet``), :class:`DatabaseTables` the tables of a relational
database. Either way the declared schema is enforced: a missing column raises
instead of being filled with nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerrank import schemas
from offerrank.sources.jdbc import PartitionedRead, jdbc_query, jdbc_table


class MissingColumnError(ValueError):
    """A source lacks a column that the declared schema requires."""


def _check_columns(name: str, actual: T.StructType, declared: T.StructType) -> None:
    have = {f.name for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"table {name} lacks column(s): {', '.join(missing)}")


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of table ``name``.

    The file footer is checked first (metadata only, no data read) so that a
    missing column fails loudly; the data is then read with the declared
    schema, which keeps column pruning and filter pushdown intact.
    """
    declared = schemas.TABLES[name]
    _check_columns(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Warehouse:
    """Lazy handles on the source tables; subclasses say where a table is read from."""

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    @property
    def invoice_lines(self) -> DataFrame:
        return self.read("invoice_lines")

    @property
    def inventory_items(self) -> DataFrame:
        return self.read("inventory_items")

    @property
    def item_group_members(self) -> DataFrame:
        return self.read("item_group_members")

    @property
    def customer_accounts(self) -> DataFrame:
        return self.read("customer_accounts")

    @property
    def account_regions(self) -> DataFrame:
        return self.read("account_regions")

    @property
    def mailing_list(self) -> DataFrame:
        return self.read("mailing_list")

    @property
    def published_offers(self) -> DataFrame:
        return self.read("published_offers")

    @property
    def campaign_sends(self) -> DataFrame:
        return self.read("campaign_sends")

    @property
    def item_prices(self) -> DataFrame:
        return self.read("item_prices")


@dataclass
class SourceTables(Warehouse):
    """The source tables of one warehouse folder."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.path(name), name)


@dataclass
class DatabaseTables(Warehouse):
    """The source tables of a relational database, under their own names.

    ``split_by`` names a number or date column for each table that is worth reading in
    parallel. The database is asked for its range, and each of ``partitions`` connections
    reads a part of it. The database applies filters on numbers and dates and sends only the
    columns in use. Filters on text stay in Spark, since many databases overlook trailing
    blanks or case.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: int = 32
    split_by: dict[str, str] = field(default_factory=lambda: {"invoice_lines": "rec_id"})

    def _ranges(self, name: str, stored: str) -> PartitionedRead | None:
        """Even ranges of a column, or none where it has no values."""
        column = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(stored)
        ends = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
        low, high = jdbc_query(self.spark, self.url, ends, self.properties).first()
        return None if low is None else PartitionedRead(column, low, high, self.partitions)

    def read(self, name: str) -> DataFrame:
        declared = schemas.TABLES[name]
        stored = {c.lower(): c for c in self.spark.read.jdbc(self.url, name, properties=self.properties).columns}
        if missing := [f.name for f in declared.fields if f.name not in stored]:
            raise MissingColumnError(f"table {name} lacks column(s): {', '.join(missing)}")
        split = self._ranges(name, stored[self.split_by[name]]) if name in self.split_by else None
        rows = jdbc_table(self.spark, self.url, name, self.properties, split)
        # The whole of a text is an expression that can't be handed to the database as a column.
        value = lambda f: F.substring(stored[f.name], 1, 2**31 - 1) if f.dataType == T.StringType() else F.col(stored[f.name]).cast(f.dataType)
        return rows.select(*[value(f).alias(f.name) for f in declared.fields])
