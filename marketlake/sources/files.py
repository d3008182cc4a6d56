"""File sources and sinks: raw JSON Lines snapshots per feed and day, the
typed Parquet lake partitioned by day, JSON readers and the file catalog
that picks the newest snapshot.

Days with responses but no records still get their folder (an empty JSON
snapshot, an empty typed Parquet partition) so that a reader of the newest
day never falls back to an older one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources import feeds

# The size test of the snapshot catalog: a file counts as large above this.
LARGE_FILE_BYTES = 2000


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of files that each hold one JSON array, with each element's
    position (``pos``) so that first-seen order survives; a file holding
    ``[]`` gives no rows."""
    text = spark.read.text(path, wholetext=True)
    items = F.from_json("value", f"array<{schema.simpleString()}>")
    return text.select(F.posexplode(items).alias("pos", "r")).select("pos", "r.*")


def scan_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of JSON Lines files; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _write_empty(spark: SparkSession, schema: StructType, path: str, fmt: str) -> None:
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").format(fmt).save(path)


def _write_by_day(
    records: DataFrame, days: DataFrame, root: str, fmt: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``records`` under ``root/batch_date=D`` for every day of
    ``days``, replacing only those day folders; returns (batch_date, n)."""
    spark = records.sparkSession
    counts = records.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"))
    per_day = days.join(counts, "batch_date", "left").select("batch_date", F.coalesce("n", F.lit(0)).alias("n"))
    per_day = per_day.cache()
    writer = (
        records.repartition("batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(root)
    # Days without records are few (a weekend, a failed request); each gets
    # an empty snapshot of the fixed schema.
    body = StructType([f for f in records.schema.fields if f.name != "batch_date"])
    for row in per_day.where(F.col("n") == 0).select("batch_date").collect():
        _write_empty(spark, body, f"{root}/batch_date={row['batch_date'].isoformat()}", fmt)
    return per_day


def feed_records(responses: DataFrame) -> dict[str, DataFrame]:
    """Decoded records of each feed; news keeps the selected windows only."""
    return {
        "listings": feeds.ingest_companies(responses).records,
        "markets": feeds.ingest_markets(responses).records,
        "bars": feeds.ingest_candles(responses).records,
        "news": feeds.selected_news(responses).records,
    }


def write_raw_snapshots(responses: DataFrame, root: str) -> DataFrame:
    """Write each feed's records per day as JSON Lines under
    ``root/{feed}/batch_date=D``; returns (feed, batch_date, n_records)."""
    out = None
    for feed, records in feed_records(responses).items():
        days = responses.where(F.col("feed") == feed).select("batch_date").distinct()
        counts = _write_by_day(records, days, f"{root}/{feed}", "json", {"ignoreNullFields": "false"})
        part = counts.select(F.lit(feed).alias("feed"), "batch_date", F.col("n").cast("long").alias("n_records"))
        out = part if out is None else out.unionByName(part)
    return out


LAKE_DATASETS = {"bars": "bars", "news": "news", "companies": "listings"}


def publish_to_lake(responses: DataFrame, root: str) -> DataFrame:
    """Publish decoded bars, news and listings as typed Parquet datasets
    partitioned by day; returns (dataset, batch_date, n_rows) read back
    from the published partitions."""
    spark = responses.sparkSession
    records = feed_records(responses)
    out = None
    for dataset, feed in LAKE_DATASETS.items():
        days = responses.where(F.col("feed") == feed).select("batch_date").distinct()
        path = f"{root}/{dataset}"
        _write_by_day(records[feed], days, path, "parquet")
        stored = spark.read.schema(records[feed].schema).parquet(path)
        counts = stored.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"))
        part = days.join(counts, "batch_date", "left").select(
            F.lit(dataset).alias("dataset"), "batch_date", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def scan_file_catalog(spark: SparkSession, root: str, min_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """Snapshot files under ``root`` with feed, day, modification time,
    size, the size test and whether the file is its feed's newest (by
    modification time, then path)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    feed = F.regexp_extract("path", r"/([^/]+)/batch_date=[^/]+/[^/]+$", 1)
    day = F.to_date(F.regexp_extract("path", r"batch_date=([0-9-]+)/", 1))
    newest = Window.partitionBy("feed").orderBy(F.desc("modificationTime"), F.desc("path"))
    return (
        files.select(feed.alias("feed"), day.alias("batch_date"), "path", "modificationTime", "length")
        .withColumn("exceeds_min_bytes", F.col("length") > F.lit(min_bytes))
        .withColumn("is_newest", F.row_number().over(newest) == 1)
    )


def scan_latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Records of the newest day under ``root``, the JSON Lines snapshots of
    one feed, from all files of that day. A day without records gives none;
    an older day never takes its place."""
    # Folders, not files: a day without records may have none.
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_date=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    days = [folder.getPath().toString() for folder in found or []]
    return scan_json_lines(spark, max(days), schema) if days else spark.createDataFrame([], schema)


def json_to_parquet(spark: SparkSession, snapshot_root: str, dst: str, schema: StructType) -> int:
    """Convert the newest snapshot under ``snapshot_root`` to Parquet at
    ``dst`` with a fixed schema, and return the number of rows written."""
    return stage(scan_latest_snapshot(spark, snapshot_root, schema), dst).count()


def stage(records: DataFrame, dst: str) -> DataFrame:
    """Replace the dataset at ``dst`` by ``records``, which may be none, and
    read it back."""
    records.write.mode("overwrite").parquet(dst)
    return records.sparkSession.read.schema(records.schema).parquet(dst)


def stage_newest(responses: DataFrame, companies: DataFrame, company_day: dt.date | None, root: str) -> DataFrame:
    """Stage the newest day of bars and news, and the ``companies`` of
    ``company_day``, as typed Parquet datasets under ``root``; returns
    (dataset, snapshot_date, n_rows)."""
    feeds_of = responses.groupBy("feed").agg(F.max("batch_date").alias("day")).where(F.col("feed").isin("bars", "news"))
    newest = {row["feed"]: row["day"] for row in feeds_of.collect()}
    found = [("companies", company_day, companies)] if company_day is not None else []
    for feed, day in newest.items():
        of_day = responses.where((F.col("feed") == feed) & (F.col("batch_date") == F.lit(day)))
        found.append((feed, day, feed_records(of_day)[feed]))
    rows = [(dataset, day, stage(records, f"{root}/{dataset}").count()) for dataset, day, records in found]
    return responses.sparkSession.createDataFrame(rows, "dataset string, snapshot_date date, n_rows long")


def query_to_parquet(spark: SparkSession, query: str, dst: str, args: dict | None = None) -> None:
    """Save a SQL query's result as a Parquet folder."""
    spark.sql(query, args or {}).write.mode("overwrite").parquet(dst)
