"""A table with one row per key that a stream keeps up to date.

Rows lie in hash buckets.  A batch reads and writes only the buckets that hold its keys, so
what it writes follows what it changes, not the size of the table.  Each batch ends with a
small list that says which batch wrote each bucket last.  Readers follow the newest list, so
they never see half a batch, and a batch that is replayed after a crash changes nothing once
its list is there.

Files below the table's folder:

* ``changes=N``: the rows that batch N brought;
* ``batch=N/_bucket=K``: bucket K as batch N left it;
* ``version=N``: the list of buckets after batch N.

Older versions stay readable until somebody removes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_BUCKET = "_bucket"


def newest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The number of the newest complete ``version=N`` folder under ``path``, or None."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    versions = sorted((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), reverse=True)
    wanted = (v for v in versions if below is None or v < below)
    return next((v for v in wanted if fs.exists(hadoop.Path(f"{path}/version={v}/_SUCCESS"))), None)


class KeyedTable:
    """The table under ``path``; its number of buckets is fixed when it is first written."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], buckets: int | None = None):
        self.spark, self.path, self.keys = spark, path, list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.new_buckets = buckets or 4 * spark.sparkContext.defaultParallelism

    def _written_by(self, below: int | None) -> tuple[int, dict[int, int]]:
        """The number of buckets, and the batch that last wrote each one that isn't empty."""
        version = newest_version(self.spark, self.path, below)
        if version is None:
            return self.new_buckets, {}
        rows = self.spark.read.parquet(f"{self.path}/version={version}").collect()
        return rows[0].buckets, {row.bucket: row.batch for row in rows if row.bucket is not None}

    def _read(self, written_by: dict[int, int], buckets: Iterable[int]) -> DataFrame:
        paths = [f"{self.path}/batch={written_by[b]}/{_BUCKET}={b}" for b in buckets if b in written_by]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int"))

    def _matching(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """``rows`` whose key is (or isn't) among ``others``; null keys are equal."""
        found = others.select(*[F.col(key).alias(f"_other_{key}") for key in self.keys]).distinct()
        return rows.join(found, [rows[key].eqNullSafe(found[f"_other_{key}"]) for key in self.keys], how)

    def rows(self, below: int | None = None) -> DataFrame:
        """All rows, as the newest batch (before ``below``) left them."""
        _, written_by = self._written_by(below)
        return self._read(written_by, written_by)

    def rows_of(self, keys: DataFrame, below: int | None = None) -> DataFrame:
        """The rows of all ``keys``; other buckets than theirs are not read."""
        buckets, written_by = self._written_by(below)
        if not written_by:
            return self._read({}, [])
        touched = [row[0] for row in self._with_bucket(keys, buckets).select(_BUCKET).distinct().collect()]
        return self._matching(self._read(written_by, touched), keys, "left_semi")

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Replaces or adds the rows of ``changes``, which holds each key once."""
        newest = newest_version(self.spark, self.path)
        if newest is not None and newest >= batch_id:
            return
        buckets, written_by = self._written_by(batch_id)
        # Saved first, so that a stream's state behind the changes is read and updated once.
        self._with_bucket(changes, buckets).write.mode("overwrite").parquet(f"{self.path}/changes={batch_id}")
        with_bucket = StructType([*self.schema.fields, StructField(_BUCKET, IntegerType())])
        changed = self.spark.read.schema(with_bucket).parquet(f"{self.path}/changes={batch_id}")
        touched = [row[0] for row in changed.select(_BUCKET).distinct().collect()]
        kept = self._matching(self._with_bucket(self._read(written_by, touched), buckets), changed, "left_anti")
        changed.unionByName(kept).repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.path}/batch={batch_id}")
        after = {**written_by, **dict.fromkeys(touched, batch_id)} or {None: None}
        rows = [(buckets, bucket, batch) for bucket, batch in after.items()]
        versions = self.spark.createDataFrame(rows, "buckets int, bucket int, batch bigint").coalesce(1)
        versions.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")
