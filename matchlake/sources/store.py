"""The table store: named tables under one root folder, read with declared schemas.

A store table is a folder (or a single file) at ``{root}/{name}{suffix}``. The three tables the
loaders maintain are append-only: they are created by the first append and never updated in
place. ``Store.replace`` writes a new version of a table to ``{root}/{name}@{number}``. The version
with the highest number that was written completely is the current one, for every reader of the
store; a Delta table is replaced in one transaction instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.schemas import TABLE_SCHEMAS

STORE_TABLES = ("player", "match_id", "match_fact")


class TableUnreadable(RuntimeError):
    """A table path exists but cannot be read as a table."""


@dataclass(frozen=True)
class Store:
    """A folder of tables. ``fmt`` is any Spark data source name (parquet, or delta if installed)."""

    root: str
    fmt: str = "parquet"
    suffix: str = ""

    def _versions(self, spark: SparkSession, name: str) -> list[int]:
        """Numbers of the table's versions, complete or not, newest first."""
        if self.fmt == "delta" or self.suffix or not path_exists(spark, self.root):
            return []
        names = folder_names(spark, self.root)
        return sorted((int(n.rpartition("@")[2]) for n in names if n.startswith(f"{name}@")), reverse=True)

    def _version_path(self, name: str, number: int) -> str:
        return f"{self.root.rstrip('/')}/{name}@{number:06d}"

    def path(self, spark: SparkSession, name: str) -> str:
        """Where the current version of a table lies."""
        for number in self._versions(spark, name):
            location = self._version_path(name, number)
            if path_exists(spark, f"{location}/_SUCCESS"):
                return location
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        return path_exists(spark, self.path(spark, name))

    def scan(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's current contents with its declared schema."""
        schema = schema or TABLE_SCHEMAS.get(name)
        reader = spark.read.format(self.fmt)
        if schema is not None and self.fmt == "parquet":
            reader = reader.schema(schema)
        df = reader.load(self.path(spark, name))
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df

    def scan_or_empty(self, spark: SparkSession, name: str,
                      schema: StructType | None = None) -> DataFrame:
        """Read a table, treating a missing path as an empty table.

        Only a missing path or an empty folder counts as empty; any other read failure is
        raised, so a corrupt destination never looks like one that needs a full reload.
        """
        schema = schema or TABLE_SCHEMAS[name]
        if not self.exists(spark, name):
            return spark.createDataFrame([], schema)
        try:
            return self.scan(spark, name, schema)
        except AnalysisException as exc:
            if _is_empty_folder_error(exc):
                return spark.createDataFrame([], schema)
            raise TableUnreadable(f"table {name!r} at {self.path(spark, name)} cannot be read") from exc

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows, creating the table on first write."""
        df.write.format(self.fmt).mode("append").save(self.path(df.sparkSession, name))

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Put ``df``, which may read the table itself, in place of a table; return the new rows.

        A write that fails leaves the old version current. Old versions stay until someone deletes
        them, so running readers are not disturbed. Only one job at a time may write to a table.
        """
        spark = df.sparkSession
        if self.fmt == "delta":
            df.write.format("delta").mode("overwrite").save(self.path(spark, name))
        else:
            number = max(self._versions(spark, name), default=0) + 1
            df.write.format(self.fmt).mode("errorifexists").save(self._version_path(name, number))
        return self.scan(spark, name)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, on any file system Spark is configured for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether a path names a folder, on any file system Spark is configured for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(path) and files.getFileStatus(path).isDirectory())


def folder_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the files and folders in a folder, on any file system Spark is configured for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(path)]


def _is_empty_folder_error(exc: AnalysisException) -> bool:
    message = str(exc)
    return "UNABLE_TO_INFER_SCHEMA" in message or "PATH_NOT_FOUND" in message


def read_tables(spark: SparkSession, tables_dir: str) -> Store:
    """The store of given tables laid out as ``{tables_dir}/{name}.parquet`` files."""
    return Store(tables_dir, "parquet", ".parquet")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One given table from a folder of ``{name}.parquet`` files."""
    return read_tables(spark, tables_dir).scan(spark, name)
