"""Catalog tables that keep every version they were published with.

A published table is a view over one of its version tables. ``replace_table`` writes a new
version beside the older ones and then points the view at it by one catalog call. So readers
see the old rows or the new ones, in every session, and a job that fails midway changes
nothing. A job may read a table and replace it. ``restore_version`` points the
view back. The version tables themselves are the log: ``versions`` lists them.

Version tables are managed by the catalog, in their namespace's folder, so dropping a version
or a partition also deletes its files.

A partition folder can't tell empty text from NULL. Text in partition columns is therefore
stored with a mark where it is empty or starts with the mark itself, which the view removes.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.session import new_work_dir

MARK = "~"
PUBLISHED = "salesflow.published"
VERSION_NAME = re.compile(r"__v(\d+)$")


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a database if it doesn't exist; its tables go to a new folder below the shared one, or to ``location``."""
    folder = location or new_work_dir(spark, f"{namespace}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)} LOCATION '{folder}'")


def version_table(name: str, version: int) -> str:
    return f"{name}__v{version}"


def stored_text(c: str | Column) -> Column:
    """Text as a partition value; see above."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c == "") | c.startswith(MARK), F.concat(F.lit(MARK), c)).otherwise(c)


def as_stored(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` as its files hold it: partition columns last and marked."""
    text = {c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)}
    return df.select(*[c for c in df.columns if c not in partition_by], *[stored_text(c).alias(c) if c in text else F.col(c) for c in partition_by])


def _version_numbers(spark: SparkSession, name: str) -> list[int]:
    """All version tables, those of failed jobs included."""
    namespace, _, table = name.rpartition(".")
    within = f"IN {quote_name(namespace)} " if namespace else ""
    found = [r["tableName"] for r in spark.sql(f"SHOW TABLES {within}LIKE '{table}__v*'").collect()]
    return sorted(int(n[len(table) + 3 :]) for n in found if re.fullmatch(r"\d+", n[len(table) + 3 :]))


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()}


def current_version(spark: SparkSession, name: str) -> int | None:
    """The version that ``name`` shows, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    source = re.search(r"FROM\s+(\S+?)\s*$", _described(spark, name).get("View Text", ""))
    found = VERSION_NAME.search(source[1].rstrip("`")) if source else None
    if not found:
        raise ValueError(f"{name} is not a table with versions")
    return int(found[1])


def current_table(spark: SparkSession, name: str) -> str:
    """Name of the version table behind ``name``."""
    version = current_version(spark, name)
    if version is None:
        raise ValueError(f"there is no table {name}")
    return version_table(name, version)


def versions(spark: SparkSession, name: str) -> list[tuple[int, str, bool]]:
    """(version, time of publication, whether it is current) of each published version, oldest first."""
    now = current_version(spark, name)
    listed = []
    for n in _version_numbers(spark, name):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(version_table(name, n))}").collect()}
        if PUBLISHED in properties:
            listed.append((n, properties[PUBLISHED], n == now))
    return listed


def read_version(spark: SparkSession, name: str, version: int) -> DataFrame:
    """Rows of one version, as the table showed them."""
    return spark.sql(_shown(spark, name, version))


def _shown(spark: SparkSession, name: str, version: int) -> str:
    """The query that turns stored rows of a version into the table's own, columns in their declared order."""
    source = version_table(name, version)
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(source)}").collect()}
    fields = {f.name: f.dataType for f in spark.table(source).schema.fields}
    partitions = {c.name for c in spark.catalog.listColumns(source) if c.isPartition}

    def column(name: str) -> str:
        quoted = f"`{name}`"
        if name in partitions and isinstance(fields[name], T.StringType):
            return f"IF(startswith({quoted}, '{MARK}'), substring({quoted}, 2), {quoted}) AS {quoted}"
        return quoted

    order = properties.get("salesflow.columns", ",".join(fields)).split(",")
    return f"SELECT {', '.join(map(column, order))} FROM {quote_name(source)}"


def restore_version(spark: SparkSession, name: str, version: int) -> None:
    """Let ``name`` show a published version, by one catalog call; no version is lost or added."""
    query = _shown(spark, name, version)
    verb = "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW"
    spark.sql(f"{verb} {quote_name(name)} AS {query}")


def _new_version(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str], location: str | None = None) -> int:
    """Create the next version's table, empty or over existing files. Creation fails for the later of two jobs, which tries again."""
    if "." in name:
        create_namespace(spark, name.rsplit(".", 1)[0])
    fields = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    place = f" LOCATION '{location}'" if location else ""
    while True:
        version = max(_version_numbers(spark, name), default=0) + 1
        target = quote_name(version_table(name, version))
        try:
            spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet{parts}{place} TBLPROPERTIES ('salesflow.columns' = '{','.join(schema.names)}')")
            return version
        except AnalysisException:
            if version not in _version_numbers(spark, name):
                raise


def _publish(spark: SparkSession, name: str, version: int) -> int:
    now = spark.sql("SELECT current_timestamp()").collect()[0][0].isoformat(sep=" ")
    spark.sql(f"ALTER TABLE {quote_name(version_table(name, version))} SET TBLPROPERTIES ('{PUBLISHED}' = '{now}')")
    restore_version(spark, name, version)
    return version


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
    """Publish ``df`` as the next version of table ``name``; returns its number."""
    spark = df.sparkSession
    version = _new_version(spark, name, df.schema, partition_by or [])
    as_stored(df, partition_by or []).write.insertInto(quote_name(version_table(name, version)))
    return _publish(spark, name, version)


def replace_partitions(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Replace the partitions of the current version that occur in ``df`` with its rows; others keep their files.

    ``df`` must not read the table. A job that is stopped midway may leave some
    partitions old and some new; running it again completes it.
    """
    spark = df.sparkSession
    target = current_table(spark, name)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        as_stored(df, partition_by).select(*spark.table(target).columns).write.insertInto(quote_name(target), overwrite=True)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(target)


def drop_partitions(spark: SparkSession, name: str, gone: DataFrame) -> None:
    """Drop the partitions of the current version that ``gone`` lists (its columns are the partition columns), files included."""
    target = current_table(spark, name)

    def value(x: str | None) -> str:
        return "NULL" if x is None else "'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"

    # As many rows as partitions, which the catalog lists on the driver anyway.
    listed = [", ".join(f"`{c}` = {value(r[c])}" for c in gone.columns) for r in as_stored(gone, gone.columns).collect()]
    for k in range(0, len(listed), 500):
        spark.sql(f"ALTER TABLE {quote_name(target)} DROP IF EXISTS " + ", ".join(f"PARTITION ({x})" for x in listed[k : k + 500]))


def register_table(spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: list[str] | None = None) -> int:
    """Attach existing Parquet files as a version of table ``name``, with every partition found.

    The files stay where they are and aren't deleted with the version. Registering the folder that
    the table shows already only looks for partitions again.
    """
    version = current_version(spark, name)
    if version is None or table_location(spark, name).split(":")[-1].rstrip("/") != location.split(":")[-1].rstrip("/"):
        version = _new_version(spark, name, schema, partition_by or [], location)
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_name(version_table(name, version))} RECOVER PARTITIONS")
    return _publish(spark, name, version)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of the current version."""
    return _described(spark, current_table(spark, name))["Location"]


def drop_old_versions(spark: SparkSession, name: str, keep: int = 1) -> list[int]:
    """Drop all but the current version and the ``keep - 1`` published last before it, files included.

    Versions that failed jobs left unpublished go too, so no other job may be publishing the table.
    """
    now = current_version(spark, name)
    kept = {now, *[n for n, _, _ in versions(spark, name) if n < now][::-1][: keep - 1]}
    gone = [n for n in _version_numbers(spark, name) if n not in kept]
    for n in gone:
        spark.sql(f"DROP TABLE {quote_name(version_table(name, n))}")
    return gone


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table and all its versions, if it exists."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP VIEW {quote_name(name)}")
    for n in _version_numbers(spark, name) if not "." in name or spark.catalog.databaseExists(name.rsplit(".", 1)[0]) else []:
        spark.sql(f"DROP TABLE {quote_name(version_table(name, n))}")


def read_table_in_order(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """``SELECT *`` on a table by name, with the given columns in their order; case doesn't matter."""
    return spark.sql(f"SELECT * FROM {quote_name(name)}").select(*columns)
