"""Table sinks: full refresh and one-partition republish, several tables at a time.

Tables are Parquet folders under a warehouse root.  Conformed tables are
rewritten whole.  Published tables are partitioned by ``reference_date`` and
``feed_code``; a republish replaces exactly one partition folder, so other
dates and feeds are untouched and an empty result leaves that partition empty.

A load writes all its tables beside the current ones, under ``spare/``, and then
changes places by renaming (``TableSwitch``).  A load that fails before that leaves the
current tables as they were.  The tables before stay in ``spare/`` until the
next load writes there.
"""

from __future__ import annotations

import datetime as dt
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanwright.sources.literal import empty_frame

CONFORMED = "odm"
PUBLISHED = "pub"
CONTROL = "ctl"
CONFIG = "cfg"
OUTBOUND = "out"
SPARE = "spare"

_CLAIMS = threading.Lock()


def table_location(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def partition_location(root: str, table: str, reference_date: dt.date, feed_code: str) -> str:
    return (f"{table_location(root, PUBLISHED, table)}/reference_date={reference_date.isoformat()}"
            f"/feed_code={feed_code}")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it was there already, so only one driver and thread gets it."""
    fs, hpath = _fs(spark, path)
    try:
        # Local file systems check and create in two steps, between which threads could meet.
        with _CLAIMS:
            return fs.createNewFile(hpath)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs(spark, source)
    to = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if not fs.rename(hpath, to):
        raise OSError(f"could not rename {source} to {target}")


class TableSwitch:
    """New versions of tables under one warehouse root, put in place together.

    ``write`` fills a table's spare folder, ``read`` gives what was written, and
    ``commit`` exchanges every written table with its spare.  Writes may come from
    several threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []
        self._lock = threading.Lock()

    def spare(self, path: str) -> str:
        """Where the next version of the table at ``path`` is written."""
        return f"{self.root}/{SPARE}/{path.removeprefix(self.root).lstrip('/')}"

    def write(self, df: DataFrame, path: str, form: str = "parquet") -> None:
        self._settle(path)
        df.write.mode("overwrite").format(form).save(self.spare(path))
        with self._lock:
            self._written.append(path)

    def write_partition(self, df: DataFrame, table: str, reference_date: dt.date, feed_code: str) -> None:
        """The next version of one date-and-feed partition; the folder implies those two columns."""
        self.write(df.drop("reference_date", "feed_code"),
                   partition_location(self.root, table, reference_date, feed_code))

    def clear(self, schema: StructType, path: str) -> None:
        """An empty next version of a table, with its schema."""
        self.write(empty_frame(self.spark, schema), path)

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(self.spare(path))

    def commit(self) -> None:
        """Put every written table in place of the current one."""
        for path in self._written:
            if exists(self.spark, path):
                _rename(self.spark, path, self._leaving(path))
            _rename(self.spark, self.spare(path), path)
            if exists(self.spark, self._leaving(path)):
                _rename(self.spark, self._leaving(path), self.spare(path))
        self._written = []

    def _leaving(self, path: str) -> str:
        return f"{self.spare(path)}.leaving"

    def _settle(self, path: str) -> None:
        """Finish an exchange that a stopped driver left half done."""
        if exists(self.spark, self._leaving(path)):
            missing = not exists(self.spark, path)
            _rename(self.spark, self._leaving(path), path if missing else self.spare(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All partitions of a published table, with the partition columns typed."""
    reader = (spark.read.option("basePath", table_location(root, PUBLISHED, table))
              .option("recursiveFileLookup", "false"))
    df = reader.parquet(table_location(root, PUBLISHED, table))
    return df.withColumn("reference_date", df["reference_date"].cast("date")).withColumn(
        "feed_code", df["feed_code"].cast("string"))


def read_partition(spark: SparkSession, root: str, table: str, reference_date: dt.date,
                   feed_code: str) -> DataFrame:
    """One partition of a published table, with its partition columns restored."""
    df = spark.read.parquet(partition_location(root, table, reference_date, feed_code))
    return df.select(F.lit(reference_date).cast("date").alias("reference_date"),
                     F.lit(feed_code).alias("feed_code"), *df.columns)
