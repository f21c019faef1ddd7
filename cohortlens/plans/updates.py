"""The directory's change feed: status reports per week, a directory kept up to date, status periods, and
how long acquisitions take.

The feed is a table of updates (``company_updates``): company id, reported status and head count, when the change took effect
and when the message came in. Messages arrive late, repeated and in any order.

``WeeklyCounts``, ``LatestValues`` and ``DirectoryRefresh`` take the feed in as a stream. With the default trigger they process what
is there and end. With ``trigger={"processingTime": "1 minute"}`` they run until their queries are stopped. They keep their
tables and checkpoints in one folder each; started again with it, they go on where they stopped.
Each micro-batch writes files of its own, which a retry replaces, so no update counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.catalog import COMPANY_UPDATES as UPDATES
from cohortlens.functions.text import top_industry
from cohortlens.operators.cleaning import prepare
from cohortlens.plans.common import prepared
from cohortlens.plans.ingest import TopicStore, file_store, load_once, read_published
from cohortlens.plans.reference_sql import NA_SQL, TOP_INDUSTRY_SQL, WS_SQL, cleaned_cte, prepared_cte
from cohortlens.sources.tables import bind_schema, table_path
from cohortlens.streaming.sinks import drain, stream_session
from cohortlens.workspace import make_dirs, new_run_dir, stored

# An update that comes in later than this no longer counts towards its week.
GRACE_DAYS = 30


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with missing values as NULL and text stripped."""
    return prepare(bind_schema(spark.read.parquet(table_path(tables_dir, "company_updates")), UPDATES))


class Feed:
    """The change feed as a folder of Parquet files, which a stream reads in the order they were added."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, updates: DataFrame) -> None:
        updates.select(UPDATES.fieldNames()).write.mode("append").parquet(self.folder)

    def subscribe(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        make_dirs(spark, self.folder)
        reader = spark.readStream.schema(UPDATES).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)


def _start(rows: DataFrame, folder: str, name: str, write, trigger: dict | None) -> StreamingQuery:
    """Run ``write(batch, path)`` on each micro-batch, with a path that belongs to that batch."""
    return (
        rows.writeStream.foreachBatch(lambda batch, number: write(batch, f"batch={number}"))
        .option("checkpointLocation", f"{folder}/checkpoints/{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All batches of a table."""
    make_dirs(spark, path)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _week(moment: str) -> Column:
    """The Monday on or before a moment."""
    day = F.col(moment).cast("date")
    return F.date_sub(day, F.weekday(day))


class WeeklyCounts:
    """Status reports per week and status, from a feed in the order in which its messages came in.

    Updates received more than ``GRACE_DAYS`` after they took effect, or before, are set aside. So no update that
    counts can be older than that once a newer message was seen, and the memory of updates seen, which
    tells repeated ones, is dropped behind that line. Counts are written per micro-batch and added up when they are read."""

    COUNTS = "week_start date, status string, n_updates bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(self, feed: Feed, *, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
        """One query for updates that count and one for those set aside."""

        def updates() -> DataFrame:
            own = stream_session(self.spark)
            # Event time needs a time zone; in this one, no local time is skipped or repeated.
            own.conf.set("spark.sql.session.timeZone", "UTC")
            return feed.subscribe(own, max_files_per_trigger).where("status IS NOT NULL")

        delay = F.col("received_at") - F.col("updated_at")
        in_time = F.coalesce(
            F.col("id").isNotNull() & (delay >= F.expr("INTERVAL '0' DAY")) & (delay <= F.expr(f"INTERVAL '{GRACE_DAYS}' DAY")),
            F.lit(False),
        )
        # The line itself is dropped too, so it is drawn a little further back.
        distinct = (
            updates().where(in_time).withColumn("updated_at", F.col("updated_at").cast("timestamp"))
            .withWatermark("updated_at", f"{GRACE_DAYS} days 1 second")
            .dropDuplicates(["id", "status", "teamSize", "updated_at"])
        )

        def count(batch: DataFrame, part: str) -> None:
            counts = batch.groupBy(_week("updated_at").alias("week_start"), "status").agg(F.count(F.lit(1)).alias("n_updates"))
            counts.write.mode("overwrite").parquet(f"{self.folder}/counts/{part}")

        def set_aside(batch: DataFrame, part: str) -> None:
            batch.write.mode("overwrite").parquet(f"{self.folder}/set_aside/{part}")

        return [
            _start(distinct, self.folder, "counts", count, trigger),
            _start(updates().where(~in_time), self.folder, "set_aside", set_aside, trigger),
        ]

    def counts(self) -> DataFrame:
        """Updates per week (its Monday) and status, open weeks included."""
        parts = _read_batches(self.spark, f"{self.folder}/counts", self.COUNTS)
        return parts.groupBy("week_start", "status").agg(F.sum("n_updates").alias("n_updates"))

    def set_aside(self) -> DataFrame:
        return _read_batches(self.spark, f"{self.folder}/set_aside", UPDATES)


class LatestValues:
    """The latest status and head count that the feed reports for each id.

    Each is the non-NULL value with the latest moment; of several at one moment, the greatest. That holds for any order of the
    updates and however often they are repeated. So each micro-batch writes just the latest values of its ids, and the
    latest of these are taken when they are read. Updates without an id or a moment are ignored."""

    LATEST = "id bigint, status struct<at: timestamp_ntz, value: string>, size struct<at: timestamp_ntz, value: float>"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self, feed: Feed, *, known_ids: DataFrame | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None
    ) -> StreamingQuery:
        """Take in the updates that weren't seen yet. Those of ids other than ``known_ids`` are set aside."""
        own = stream_session(self.spark)
        updates = feed.subscribe(own, max_files_per_trigger).where("id IS NOT NULL AND updated_at IS NOT NULL")

        def take_in(batch: DataFrame, part: str) -> None:
            batch.persist()
            latest = batch.groupBy("id").agg(*[
                F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("updated_at").alias("at"), F.col(c).alias("value")))).alias(name)
                for c, name in (("status", "status"), ("teamSize", "size"))
            ])
            if known_ids is not None:
                latest = latest.join(known_ids, "id", "left_semi")
                batch.join(known_ids, "id", "left_anti").distinct().write.mode("overwrite").parquet(f"{self.folder}/set_aside/{part}")
            latest.write.mode("overwrite").parquet(f"{self.folder}/latest/{part}")
            batch.unpersist()

        return _start(updates, self.folder, "latest", take_in, trigger)

    def values(self) -> DataFrame:
        """``id``, ``latest_status`` and ``latest_size`` as of now."""
        parts = _read_batches(self.spark, f"{self.folder}/latest", self.LATEST)
        return parts.groupBy("id").agg(F.max("status")["value"].alias("latest_status"), F.max("size")["value"].alias("latest_size"))

    def set_aside(self) -> DataFrame:
        return _read_batches(self.spark, f"{self.folder}/set_aside", UPDATES).distinct()


class DirectoryRefresh:
    """The published companies with the latest status and head count that the feed reports. The topic
    itself is never written again. Updates whose id no published row has are set aside."""

    def __init__(self, spark: SparkSession, store: TopicStore, folder: str):
        self.spark = spark
        self.store = store
        self.latest = LatestValues(spark, folder)

    def start(self, feed: Feed, **options) -> StreamingQuery:
        listed = stored(read_published(self.spark, self.store, "companies").select("id").distinct(), "published-ids")
        return self.latest.start(feed, known_ids=listed, **options)

    def companies(self) -> DataFrame:
        """The published rows, brought up to date."""
        published = read_published(self.spark, self.store, "companies")
        new = {"status": F.coalesce("latest_status", "status"), "teamSize": F.coalesce("latest_size", "teamSize")}
        return published.join(self.latest.values(), "id", "left").select([new.get(c, F.col(c)).alias(c) for c in published.columns])

    def set_aside(self) -> DataFrame:
        return self.latest.set_aside()


def industry_board(latest: DataFrame, industries: DataFrame) -> DataFrame:
    """How each top-level industry is doing, from the latest values of each id: companies, acquired and
    inactive ones, and people employed by the rest."""
    links = industries.where("id IS NOT NULL AND industry IS NOT NULL").select("id", top_industry("industry").alias("top_industry")).distinct()
    closed = F.coalesce(F.col("latest_status").isin("Acquired", "Inactive"), F.lit(False))
    return latest.join(links, "id").groupBy("top_industry").agg(
        F.count(F.lit(1)).alias("n_companies"), F.count_if(F.col("latest_status") == "Acquired").alias("n_acquired"),
        F.count_if(F.col("latest_status") == "Inactive").alias("n_inactive"),
        F.coalesce(F.sum(F.when(~closed, F.col("latest_size").cast("double"))), F.lit(0.0)).alias("headcount"),
    )


def live_industry_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each top-level industry is doing by the change feed. The board is worked out from the latest values
    whenever it is read, so a company that changes leaves its old count."""
    run = new_run_dir(spark, "live_industry_board")
    feed = Feed(spark, f"{run}/feed")
    feed.add(read_updates(spark, tables_dir))
    latest = LatestValues(spark, run)
    drain(latest.start(feed))
    return industry_board(latest.values(), prepared(spark, tables_dir, "industries"))


def weekly_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status reports per week and status, late and unusable ones left out."""
    run = new_run_dir(spark, "weekly_status_changes")
    feed = Feed(spark, f"{run}/feed")
    feed.add(read_updates(spark, tables_dir).repartitionByRange("received_at").sortWithinPartitions("received_at"))
    weekly = WeeklyCounts(spark, run)
    for query in weekly.start(feed):
        drain(query)
    return weekly.counts()


def refresh_directory(spark: SparkSession, tables_dir: str, store: TopicStore | None = None) -> DataFrame:
    """The loaded companies with the status and head count that the change feed reports last."""
    run = new_run_dir(spark, "refresh_directory")
    store = store or file_store(spark, run)
    load_once(spark, tables_dir, ["companies"], store)
    feed = Feed(spark, f"{run}/feed")
    feed.add(read_updates(spark, tables_dir))
    refresh = DirectoryRefresh(spark, store, run)
    drain(refresh.start(feed))
    return refresh.companies()


def company_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's status over time, as periods without gaps; the last one is open."""
    reports = read_updates(spark, tables_dir).where("id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL")
    moments = reports.groupBy("id", "updated_at").agg(F.max("status").alias("status"))
    order = Window.partitionBy("id").orderBy("updated_at")
    changes = moments.where("id IS NOT NULL").withColumn("before", F.lag("status").over(order)).where("before IS NULL OR before <> status")
    return changes.select(
        "id", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to")
    )


def acquisition_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of companies acquired after so many months (of 30 days), by
    top-level industry. Companies that closed count up to that moment, and running ones up to the feed's end."""
    updates = read_updates(spark, tables_dir).where("id IS NOT NULL AND updated_at IS NOT NULL")
    ended = F.col("status").isin("Acquired", "Inactive")
    # Of several statuses at one moment, 'Acquired' decides.
    end = F.min(F.when(ended, F.struct(F.col("updated_at").alias("at"), (F.col("status") != "Acquired").alias("closed"))))
    spans = updates.groupBy("id").agg(F.min("updated_at").alias("start"), end.alias("end"))
    last = updates.agg(F.max("updated_at")).scalar()
    spans = spans.select("id", "start", F.coalesce("end.at", last).alias("stop"), F.coalesce(~F.col("end.closed"), F.lit(False)).alias("acquired"))
    lengths = spans.select("id", F.expr("(stop - start) DIV INTERVAL '30' DAY").alias("months"), F.col("acquired").cast("int"))
    industries = prepared(spark, tables_dir, "industries").where("id IS NOT NULL AND industry IS NOT NULL")
    industries = industries.select("id", top_industry("industry").alias("top_industry")).distinct()
    # From here on, there is at most one row per industry and month.
    by_length = lengths.join(industries, "id").groupBy("top_industry", "months").agg(
        F.count(F.lit(1)).alias("n_ended"), F.sum("acquired").alias("n_acquired")
    )
    longest_first = Window.partitionBy("top_industry").orderBy(F.desc("months"))
    events = by_length.withColumn("n_at_risk", F.sum("n_ended").over(longest_first)).where("n_acquired > 0")
    staying = F.collect_list(1 - F.col("n_acquired") / F.col("n_at_risk")).over(Window.partitionBy("top_industry").orderBy("months"))
    share = 1 - F.aggregate(staying, F.lit(1.0), lambda product, x: product * x)
    return events.select("top_industry", "months", "n_at_risk", "n_acquired", share.alias("acquired_share"))


# Reference SQL (DuckDB, over the raw tables as views).

UPDATES_SQL = f"""u AS (
  SELECT id, trim(CASE WHEN status IN ({NA_SQL}) THEN NULL ELSE status END, {WS_SQL}) AS status,
         CASE WHEN isnan(teamSize) THEN NULL ELSE teamSize END AS teamSize, updated_at, received_at
  FROM company_updates)"""

WEEKLY_STATUS_CHANGES_SQL = f"""
WITH {UPDATES_SQL},
d AS (SELECT DISTINCT id, status, teamSize, updated_at FROM u
      WHERE status IS NOT NULL AND id IS NOT NULL
        AND received_at >= updated_at AND received_at - updated_at <= INTERVAL '{GRACE_DAYS}' DAY)
SELECT CAST(date_trunc('week', updated_at) AS DATE) AS week_start, status, count(*) AS n_updates
FROM d GROUP BY ALL
"""

REFRESH_DIRECTORY_SQL = f"""
WITH {cleaned_cte("companies", "c")}, {UPDATES_SQL},
s AS (SELECT id, max({{'at': updated_at, 'v': status}}) AS s FROM u
      WHERE updated_at IS NOT NULL AND status IS NOT NULL GROUP BY id),
t AS (SELECT id, max({{'at': updated_at, 'v': teamSize}}) AS t FROM u
      WHERE updated_at IS NOT NULL AND teamSize IS NOT NULL GROUP BY id)
SELECT c.id, name, slug, website, smallLogoUrl, oneLiner, longDescription,
       coalesce(t.t.v, c.teamSize) AS teamSize, url, batch, coalesce(s.s.v, c.status) AS status
FROM c LEFT JOIN s ON c.id = s.id LEFT JOIN t ON c.id = t.id
"""

COMPANY_STATUS_HISTORY_SQL = f"""
WITH {UPDATES_SQL},
m AS (SELECT id, updated_at, max(status) AS status FROM u
      WHERE id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY updated_at) AS before FROM m)
SELECT id, status, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM c WHERE before IS DISTINCT FROM status
"""

ACQUISITION_TIMING_SQL = f"""
WITH {UPDATES_SQL}, {prepared_cte("industries", "i")},
v AS (SELECT * FROM u WHERE id IS NOT NULL AND updated_at IS NOT NULL),
e AS (SELECT id, min(updated_at) AS start, min(updated_at) FILTER (WHERE status IN ('Acquired', 'Inactive')) AS stop,
             min(updated_at) FILTER (WHERE status = 'Acquired') AS sold FROM v GROUP BY id),
l AS (SELECT id, (epoch_us(coalesce(stop, (SELECT max(updated_at) FROM v))) - epoch_us(start)) // 2592000000000 AS months,
             coalesce(stop = sold, FALSE) AS acquired FROM e),
t AS (SELECT DISTINCT id, {TOP_INDUSTRY_SQL} AS top_industry FROM i WHERE id IS NOT NULL AND industry IS NOT NULL),
x AS (SELECT top_industry, months, acquired FROM l JOIN t USING (id)),
r AS (SELECT a.top_industry, a.months, count(*) AS n_at_risk, count(*) FILTER (WHERE b.months = a.months AND b.acquired) AS n_acquired
      FROM (SELECT DISTINCT top_industry, months FROM x WHERE acquired) a
      JOIN x b ON b.top_industry = a.top_industry AND b.months >= a.months GROUP BY ALL)
SELECT *, 1 - product(1 - n_acquired / n_at_risk) OVER (PARTITION BY top_industry ORDER BY months) AS acquired_share FROM r
"""

LIVE_INDUSTRY_BOARD_SQL = f"""
WITH {UPDATES_SQL}, {prepared_cte("industries", "i")},
l AS (SELECT id, (max({{'at': updated_at, 'v': status}}) FILTER (WHERE status IS NOT NULL)).v AS status,
             (max({{'at': updated_at, 'v': teamSize}}) FILTER (WHERE teamSize IS NOT NULL)).v AS size
      FROM u WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY id),
t AS (SELECT DISTINCT id, {TOP_INDUSTRY_SQL} AS top_industry FROM i WHERE id IS NOT NULL AND industry IS NOT NULL)
SELECT top_industry, count(*) AS n_companies, count(*) FILTER (WHERE status = 'Acquired') AS n_acquired,
       count(*) FILTER (WHERE status = 'Inactive') AS n_inactive,
       coalesce(sum(CAST(size AS DOUBLE)) FILTER (WHERE coalesce(status NOT IN ('Acquired', 'Inactive'), TRUE)), 0) AS headcount
FROM l JOIN t USING (id) GROUP BY top_industry
"""
