"""Raw input tables and stored output tables.

Raw tables are Parquet files named ``<name>.parquet`` inside one folder.
A stored table is a folder of numbered versions under a tables root. A new
version is written completely to a staging folder and then renamed to the next
number, one atomic step, and readers take the highest number. So a reader sees
either the old or the new table, a stopped run leaves the old one, and queries
that still read an older version finish. Nothing here deletes versions: how
long to keep them is for the owner of the folder to say.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session setting that names the folder where flows store their tables.
TABLES_DIR_CONF = "spark.thermoload.tablesDir"

#: Parquet options for tables of whole files. A reader takes a page, and up to 4,096 rows of a row group, into memory
#: at once; without these, a page has at least 100 rows, however large they are.
WHOLE_TEXTS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.row.count.limit": "8",
}


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 8) -> Iterator[None]:
    """Parquet scans that start in this block take ``rows`` rows into memory at once, for tables of whole files."""
    key = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def tables_root(spark: SparkSession) -> str:
    """Folder holding stored tables.

    ``spark.thermoload.tablesDir`` when set, else a ``thermoload`` folder in the
    session's warehouse directory, which a cluster places on shared storage.
    """
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/thermoload"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to a folder under the tables root when the session names none.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or tables_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _hadoop_fs(spark, src)
    _, d = _hadoop_fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    validate: Callable[[], None] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Replace table ``name`` under ``root`` with ``df`` and return a scan of it.

    ``validate()`` runs after the data is staged and before it becomes the
    current version, so a failed check (typically on metrics gathered during
    the write with ``DataFrame.observe``) leaves the old table in place.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    staging = f"{root}/_staging/{name}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if validate is not None:
        validate()
    final = f"{root}/{name}/{max(_versions(spark, root, name), default=0) + 1:08d}"
    _rename(spark, staging, final)
    return spark.read.schema(df.schema).parquet(final)


def _versions(spark: SparkSession, root: str, name: str) -> list[int]:
    return [int(n) for n in list_dir(spark, f"{root}/{name}") if n.isdigit()]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the current version of a stored table."""
    versions = _versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no table {name} under {root}")
    return spark.read.parquet(f"{root}/{name}/{max(versions):08d}")


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """The stored tables under ``root`` as a one-column DataFrame ``name``."""
    names = [n for n in list_dir(spark, root) if not n.startswith("_")]
    return spark.createDataFrame([(n,) for n in names], "name string")
