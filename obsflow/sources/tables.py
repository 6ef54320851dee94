"""The anomaly table and other catalog tables: create, append, read, and
rewrite as a new version.

Tables live in the session catalog with an explicit location. A rewrite never
touches the files it reads: the new content goes to a fresh version folder
and the table is then pointed at it with ``ALTER TABLE ... SET LOCATION``, so
readers switch atomically from one complete version to the next. With an
Iceberg or Delta catalog the same calls work through ``provider``.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import ANOMALY_DDL
from obsflow.session import work_root


def _namespace(name: str) -> str | None:
    return name.rsplit(".", 1)[0] if "." in name else None


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if absent, with its folder under the work root: a
    table's own location may be a folder that is only read."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{work_root(spark)}/{namespace}.db'")


def ensure_table(
    spark: SparkSession,
    name: str,
    ddl: str,
    location: str | None = None,
    provider: str = "parquet",
    partitioned_by: tuple[str, ...] = (),
    properties: dict[str, str] | None = None,
    nested: bool = False,
) -> None:
    """``CREATE TABLE IF NOT EXISTS``; an existing table is left alone.
    ``nested``: files in folders below the table's own count as well."""
    ns = _namespace(name)
    if ns:
        ensure_namespace(spark, ns)
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    options = " OPTIONS ('recursiveFileLookup' = 'true')" if nested else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {provider}{options}{parts}{loc}{props}")


def ensure_anomaly_table(
    spark: SparkSession, name: str, location: str | None = None, provider: str = "parquet"
) -> None:
    """Namespace and unpartitioned anomaly table, created if absent."""
    ensure_table(spark, name, ANOMALY_DDL, location, provider, nested=provider == "parquet")


# --------------------------------------------------------------------------
# Tables of nested files
#
# Every append is one folder in the table's location. It is written under a name
# that readers pass over and then renamed, so they see all of it or nothing.
# --------------------------------------------------------------------------

_STREAMED = re.compile(r"streamed-([0-9a-f]{12})-([0-9]+)")


def _files(spark: SparkSession, path: str):
    """Hadoop's view of a path and of the store that holds it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _appended(spark: SparkSession, location: str) -> list[str]:
    """The names of what readers see in a table's location."""
    at, store = _files(spark, location)
    names = [status.getPath().getName() for status in store.listStatus(at)] if store.exists(at) else []
    return sorted(name for name in names if name[0] not in "_.")


def _reveal(spark: SparkSession, hidden: str, shown: str) -> None:
    """Rename a folder in one step, unless one of that name is there: then it
    holds the same rows, put there by an earlier or another attempt."""
    jvm = spark.sparkContext._jvm
    source, _ = _files(spark, hidden)
    target, store = _files(spark, shown)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise


def _put(df: DataFrame, location: str, name: str) -> None:
    hidden = f"{location}/_{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(hidden)
    _reveal(df.sparkSession, hidden, f"{location}/{name}")


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(F.col("key") == key).collect()
    return found[0]["value"] if found else None


def _taken_in(spark: SparkSession, name: str, folder: str) -> bool:
    """Whether a rewrite of the table has taken in this append."""
    streamed = _STREAMED.fullmatch(folder)
    if streamed:
        last = _property(spark, name, f"streamed.{streamed[1]}")
        return last is not None and int(last) >= int(streamed[2])
    return folder in (_property(spark, name, "appended") or "").split(",")


def _append_folder(df: DataFrame, name: str, folder: str) -> None:
    """Add rows as one folder, once. If the table is rewritten meanwhile, the
    rows are in the new version in the end: the rewrite takes them along, or they
    are put there here."""
    spark = df.sparkSession
    rows, location = df.select(*spark_columns(spark, name)), None
    while (now := table_location(spark, name).rstrip("/")) != location:
        if folder in _appended(spark, now) or _taken_in(spark, name, folder):
            break
        _put(rows, now, folder)
        rows, location = spark.read.schema(rows.schema).parquet(f"{now}/{folder}"), now
    spark.catalog.refreshTable(name)


def append_micro_batch(spark: SparkSession, name: str, checkpoint: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function that appends to a table of nested files.

    Readers see whole micro-batches only. Each has a folder named for its stream
    and number, so one that runs again adds nothing. Batch jobs can append to the
    same table, and it can be rewritten, while the stream runs. A stream whose
    checkpoint was lost counts as another one. ``change`` is applied to each
    micro-batch before.
    """

    def append(batch: DataFrame, number: int) -> None:
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""  # kept in the checkpoint
        stream = hashlib.sha256((checkpoint + query).encode()).hexdigest()[:12]
        _append_folder(change(batch), name, f"streamed-{stream}-{number}")
        spark.catalog.refreshTable(name)  # in the session that reads the table, not the stream's own copy of it

    return append


def append_batch(df: DataFrame, name: str) -> None:
    """Append a bounded DataFrame to an existing table (by column name)."""
    spark = df.sparkSession
    nested = any(r["col_name"] == "Storage Properties" and "recursiveFileLookup" in r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect())
    if nested:
        _append_folder(df, name, f"batch-{uuid.uuid4().hex[:12]}")
    else:
        df.select(*spark_columns(spark, name)).write.insertInto(name)


def rewrite_table(spark: SparkSession, name: str, change: Callable[[DataFrame], DataFrame], root: str) -> None:
    """Replace a table's rows by ``change(rows)`` in a new version under ``root``.

    The files being read are left alone, and a rewrite that breaks off leaves the
    table as it was. Rows that streams or batch jobs append meanwhile are taken
    along as they are; one that lands in the moment of the switch can be missing
    from the table until this function returns. Run one rewrite at a time.
    """
    spark.catalog.refreshTable(name)
    old = table_location(spark, name).rstrip("/")
    schema = spark.table(name).schema
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    at, store = _files(spark, old)
    single = store.exists(at) and store.getFileStatus(at).isFile()
    before = [] if single else _appended(spark, old)

    def rows(names: list[str]) -> DataFrame:
        paths = [old] if single else [f"{old}/{n}" for n in names]
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths) if paths else spark.createDataFrame([], schema)

    _put(change(rows(before)), version, f"merged-{uuid.uuid4().hex[:12]}")

    def take_along() -> bool:
        new = [] if single else [n for n in _appended(spark, old) if n not in before]
        for n in new:
            _put(rows([n]), version, n)
        before.extend(new)
        return bool(new)

    while take_along():
        pass
    last = {}
    for stream, number in (m.groups() for m in map(_STREAMED.fullmatch, before) if m):
        last[f"streamed.{stream}"] = max(int(number), last.get(f"streamed.{stream}", -1))
    last["appended"] = ",".join(n for n in before if n.startswith("batch-"))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in last.items())})")
    switch_version(spark, name, version)
    take_along()
    spark.catalog.refreshTable(name)


FILE_BYTES = 256 << 20


def compact_table(spark: SparkSession, name: str, root: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge a table's small files into as few as its size needs, about
    ``file_bytes`` each, while jobs go on appending to it. Returns the number of
    files that were merged, 0 if there are few enough already. All rows are
    written anew, so run it when small files have come to be many."""
    spark.catalog.refreshTable(name)
    location = table_location(spark, name).rstrip("/")
    size = 0
    for folder in _appended(spark, location):
        at, store = _files(spark, f"{location}/{folder}")
        size += store.getContentSummary(at).getLength()
    files = len(spark.table(name).inputFiles())
    wanted = max(1, math.ceil(size / file_bytes))
    if files <= wanted:
        return 0
    rewrite_table(spark, name, lambda rows: rows.coalesce(wanted), root)
    return files


def spark_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name)]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a whole table. A missing or unreadable table raises."""
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def register_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Point a catalog table at existing Parquet data (a folder or file)."""
    ensure_table(spark, name, ddl, location, nested=True)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new version folder under ``root``; readers do not see
    it until :func:`switch_version`."""
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    return version


def switch_version(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)


def publish_version(df: DataFrame, name: str, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version folder under ``root`` and switch the table
    to it: the table then holds these rows and nothing else. To change a table
    that others append to, use :func:`rewrite_table`."""
    version = write_version(df, root, partition_by)
    switch_version(df.sparkSession, name, version)
    return version


def write_partitioned_table(
    df: DataFrame, name: str, location: str, partition_by: tuple[str, ...], spread_by: tuple[str, ...] = ()
) -> None:
    """Create a table partitioned by ``partition_by`` (null values go to the
    default partition) so range scans on it read only their partitions.
    ``spread_by`` names columns by which a large partition is split among
    tasks."""
    ns = _namespace(name)
    if ns:
        ensure_namespace(df.sparkSession, ns)
    # Range partitioning gives each task a few neighbouring partitions, so each
    # partition gets a few files rather than one per task.
    (
        df.repartitionByRange(*partition_by, *spread_by)
        .write.mode("errorifexists")
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", location)
        .saveAsTable(name)
    )
