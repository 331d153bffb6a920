"""Tables written one version (or one micro-batch) at a time, safely re-runnable.

Each version is a partition ``version=<n>`` of one Parquet dataset, written
with a dynamic partition overwrite: re-writing version ``n`` after a failure
replaces exactly that partition and nothing else, and a version only becomes
visible when its write commits. Readers pick a version explicitly, or the
latest one, so a reader never mixes two versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("version", T.LongType())])

    def write(self, df: DataFrame, version: int) -> None:
        cols = [f.name for f in self.schema.fields]
        (
            df.select(*cols)
            .withColumn("version", F.lit(int(version)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self.root)
        )

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._full_schema()).parquet(self.root)
        except Exception as exc:  # the dataset does not exist before the first write
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def read(self, version: int) -> DataFrame:
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df.where(F.col("version") == F.lit(int(version))).drop("version")

    def latest_version(self, below: int | None = None) -> int | None:
        """The highest committed version (below ``below`` when given), or None.

        Only the partition column is read, so no data pages are scanned.
        """
        df = self._all()
        if df is None:
            return None
        if below is not None:
            df = df.where(F.col("version") < F.lit(int(below)))
        row = df.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])


MANIFEST = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("data_version", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)


def client_bucket(buckets: int) -> F.Column:
    """The state bucket of a row: a stable hash of ``client_id`` modulo ``buckets``."""
    return F.pmod(F.xxhash64("client_id"), F.lit(buckets)).cast("int")


class BucketedVersions:
    """Per-client tables split into buckets, where a version rewrites only touched buckets.

    Data lives under ``<root>/<table>/bucket=<b>/version=<n>``. The manifest (a
    :class:`VersionedTable` of ``table, bucket -> data_version``, bounded by
    the bucket count) says which version of each bucket is current; it is
    written after the data, so a version exists once its manifest does, and a
    replayed version rewrites the same partitions. Readers address the current
    partitions by path, so older versions are never scanned. Every touched
    bucket receives one all-null marker row, so its partition exists even when
    no data row falls in it; readers drop the marker.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], buckets: int = 8):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.buckets = buckets
        self.manifest = VersionedTable(spark, f"{root}/manifest", MANIFEST)

    def latest(self, below: int | None = None) -> int | None:
        return self.manifest.latest_version(below)

    def current(self, version: int | None) -> dict[str, dict[int, int]]:
        """``table -> bucket -> data version`` as of manifest ``version``."""
        out: dict[str, dict[int, int]] = {name: {} for name in self.schemas}
        if version is not None:
            for r in self.manifest.read(version).collect():
                if r.buckets != self.buckets:
                    raise ValueError(f"the state under {self.root} has {r.buckets} buckets, not {self.buckets}")
                out.setdefault(r.table, {})[r.bucket] = r.data_version
        return out

    def touched_buckets(self, df: DataFrame) -> set[int]:
        """Buckets of the clients in ``df`` (at most the bucket count, collected to the driver)."""
        return {r.bucket for r in df.select(client_bucket(self.buckets).alias("bucket")).distinct().collect()}

    def read(self, name: str, current: dict[str, dict[int, int]], buckets: set[int] | None = None) -> DataFrame:
        """Rows of ``name`` in ``buckets`` (all when None) at their current versions."""
        schema = self.schemas[name]
        chosen = {b: v for b, v in current.get(name, {}).items() if buckets is None or b in buckets}
        if not chosen:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        paths = [f"{base}/bucket={b}/version={v}" for b, v in sorted(chosen.items())]
        extra = [T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())]
        df = self.spark.read.option("basePath", base).schema(T.StructType(list(schema.fields) + extra)).parquet(*paths)
        return df.where(F.col("client_id").isNotNull()).select(*[f.name for f in schema.fields])

    def write(self, name: str, df: DataFrame, version: int, touched: set[int]) -> None:
        """Write ``df`` as ``version`` of the ``touched`` buckets (its rows must fall in them).

        Rows are brought together by bucket, and a large bucket is spread over several tasks
        and files of the advisory partition size.
        """
        schema = self.schemas[name]
        cols = [f.name for f in schema.fields]
        markers = self.spark.createDataFrame([(b,) for b in sorted(touched)], "bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], "bucket"
        )
        data = df.select(*cols).withColumn("bucket", client_bucket(self.buckets))
        (
            data.unionByName(markers)
            .hint("rebalance", "bucket")
            .withColumn("version", F.lit(int(version)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version")
            .parquet(f"{self.root}/{name}")
        )

    def commit(self, current: dict[str, dict[int, int]], touched: set[int], version: int) -> dict[str, dict[int, int]]:
        """Point the touched buckets of every table at ``version`` and write the manifest."""
        new = {name: dict(buckets) for name, buckets in current.items()}
        for name in self.schemas:
            new.setdefault(name, {}).update({b: int(version) for b in touched})
        rows = [(name, b, v, self.buckets) for name, buckets in sorted(new.items()) for b, v in sorted(buckets.items())]
        self.manifest.write(self.spark.createDataFrame(rows, MANIFEST), version)
        return new
