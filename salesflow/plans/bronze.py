"""Landing CSV exports as bronze Parquet.

* ``ingest_bronze`` replaces the bronze folder with every landed file, and
  ``append_bronze`` adds files. Both match fields by header name, file by file.
* ``ingest_direct`` binds the fixed schema by position and writes a typed
  table and a Parquet copy in one step.
* ``ingest_new_files`` appends only files not loaded before.  It is a
  Structured Streaming query run with ``availableNow``: the file source's
  checkpoint records which files were read and the file sink's log records
  which were committed, together with the append, so a run stopped midway
  and restarted loads every file exactly once.
"""

from __future__ import annotations

import csv
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.clean import clean_lines
from salesflow.schema import BRONZE_SCHEMA, INGESTION_TIME, SALES_COLUMNS, SOURCE_FILE, SRC_FILE, TEXT_SCHEMA
from salesflow.sources.files import CSV_OPTIONS
from salesflow.sources.tables import replace_table

# Landed exports end in .csv; unfinished uploads end in .part and are never read.
LANDED_FILE_GLOB = "*.csv"
# By default a stream skips files that are a week older than the newest it has seen.
ANY_AGE = "36500d"


def add_lineage(df: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Add the load time (one value per run) and the URI of each row's source file."""
    t = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return df.select(*df.columns, t.alias(INGESTION_TIME), F.col("_metadata.file_path").alias(SOURCE_FILE))


def landed_lines_as_bronze(lines: DataFrame) -> DataFrame:
    """Landed lines (``src_file``, ``landed_at``) in bronze shape: the source file, and this run as load time."""
    return lines.select(
        *SALES_COLUMNS,
        F.current_timestamp().alias(INGESTION_TIME),
        F.col(SRC_FILE).alias(SOURCE_FILE),
    )


def _landed(reader: DataFrameReader) -> DataFrameReader:
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", LANDED_FILE_GLOB)


def files_by_header(spark: SparkSession, landing: str) -> list[tuple[list[str], list[str]]]:
    """The different headers of the landed CSV files, as upper-case names, each with the files that have it."""
    lines = _landed(spark.read).text(landing).select("value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path", "_metadata.file_block_start")
    headers = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    # As many names as files, which Spark lists on the driver too before it reads them.
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [([name.strip().upper() for name in next(csv.reader([r.header.removeprefix("\ufeff")]))], r.files) for r in found if r.header.strip()]


def read_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed CSV file below ``landing`` (recursively), fields as text by header name, with the file's URI.

    Names are matched whatever their case and place, so exports of different versions can lie side by side.
    The 25 export columns come first, NULL where a file lacks them, then ``source_file``, then new columns by name.
    """
    parts = []
    for names, files in files_by_header(spark, landing):
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(files)
        parts.append(rows.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE)))
    nothing = spark.createDataFrame([], T.StructType([*TEXT_SCHEMA.fields, T.StructField(SOURCE_FILE, T.StringType())]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, nothing)
    return rows.select(*nothing.columns, *sorted(set(rows.columns) - set(nothing.columns)))


def _as_bronze(rows: DataFrame) -> DataFrame:
    new = [c for c in rows.columns if c not in (*SALES_COLUMNS, SOURCE_FILE)]
    return rows.select(*SALES_COLUMNS, F.current_timestamp().alias(INGESTION_TIME), SOURCE_FILE, *new)


def ingest_bronze(spark: SparkSession, landing: str, bronze: str) -> str:
    """Replace the bronze folder with all landed records, as text, plus lineage."""
    _as_bronze(read_landed_files(spark, landing)).write.mode("overwrite").option("compression", "snappy").parquet(bronze)
    return bronze


def append_bronze(spark: SparkSession, landing: str, bronze: str) -> str:
    """Add the records of the files below ``landing`` to bronze, new columns included; older data files stay as they are."""
    _as_bronze(read_landed_files(spark, landing)).write.mode("append").option("compression", "snappy").parquet(bronze)
    return bronze


def ingest_direct(spark: SparkSession, landing: str, table: str, copy_path: str) -> DataFrame:
    """CSV straight to a typed, unpartitioned table and a Parquet copy; returns the copy read back.

    Fields bind by position; no record is dropped.  The copy is written
    first and the table is made from it, so both hold the same rows.
    """
    text = (
        spark.read.options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", LANDED_FILE_GLOB)
        .option("enforceSchema", "true")
        .schema(TEXT_SCHEMA)
        .csv(landing)
    )
    typed = clean_lines(text).select(*SALES_COLUMNS)
    typed.write.mode("overwrite").option("compression", "snappy").parquet(copy_path)
    copy = spark.read.parquet(copy_path)
    replace_table(copy, table)
    return spark.read.parquet(copy_path)


def _stream_landed_files(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", LANDED_FILE_GLOB)
        .option("enforceSchema", "true")
        .option("maxFileAge", ANY_AGE)
        .schema(TEXT_SCHEMA)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(landing)


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Append the records of files not loaded by an earlier run to bronze, then stop.

    Files may land in any order of age.  All rows of a run carry one load time.
    """
    now = F.timestamp_micros(F.lit(time.time_ns() // 1000))
    rows = add_lineage(_stream_landed_files(spark, landing, max_files_per_batch), now)
    query = (
        rows.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze rows; for a folder written by a stream only committed files are read."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze)


def read_all_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze rows with the columns that later exports added; these are NULL in older records."""
    rows = spark.read.option("mergeSchema", "true").parquet(bronze)
    return rows.select(*BRONZE_SCHEMA.names, *[c for c in rows.columns if c not in BRONZE_SCHEMA.names])
