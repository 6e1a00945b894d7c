"""Structured Streaming versions of the crawl jobs.

Stored pages arrive as files; each job reads them with ``readStream`` and
handles every micro-batch in ``foreachBatch``. Progress lives in the
stream's checkpoint, and every batch writes only to paths keyed by its batch
id or by run, with overwrite semantics. A batch that is replayed after a
failure therefore rewrites the same files, so a restart never loses or
doubles a batch.

* ``fetch_health_windows``: hourly fetch counts per batch are additive, so
  each batch writes its partial counts and readers sum them; late rows
  simply add to their window.
* ``page_ingest_stream``: parsed records are upserted into a table
  partitioned by run: the batch's records are merged with the stored ones
  of the runs it touches (latest fetch wins) and those run partitions are
  replaced.
* ``listing_change_feed`` and ``lifecycle_stream``: each page is parsed once,
  in the batch that brings it, and only its links or the outcome of its
  extraction are landed. The runs a batch touches, and all later ones, are
  recomputed from what is landed and written per run. The fold restarts from
  the stored state of the last run before them, so a run is applied once per
  arrival of its pages and never skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.operators import pages, replay, search
from rentscope.schemas import LISTING_PAGES, LIVE, LOST, SEARCH_PAGES
from rentscope.sources.workspace import is_dir, list_dirs, path_exists

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table folder (or of one table file in a folder)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_stream(batches: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        batches.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_ids(batch: DataFrame, col: str) -> list:
    return [r[0] for r in batch.select(col).distinct().collect()]


# -- fetch health ------------------------------------------------------------


def health_counts(rows: DataFrame) -> DataFrame:
    """Fetch outcomes per hour of ``fetched_at``."""
    s = F.col("http_status")
    return (
        rows.groupBy(F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(s.between(200, 299)).alias("ok"),
            F.count_if(s == 404).alias("not_found"),
            F.count_if(s.between(500, 599)).alias("server_error"),
            F.count_if(s.isNotNull() & ~s.between(200, 299) & (s != 404) & ~s.between(500, 599)).alias("other_status"),
            F.count_if(s.isNull()).alias("failed"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "fetches", "ok", "not_found", "server_error", "other_status", "failed",
        )
    )


def fetch_health_windows(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly detail-page fetch health; every row counts, late ones included."""
    partials = f"{work}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        health_counts(batch).write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    run_stream(file_stream(spark, source, LISTING_PAGES, files_per_batch), handle, f"{work}/checkpoint",
               "fetch_health")
    if not list_dirs(spark, partials):
        return health_counts(spark.createDataFrame([], LISTING_PAGES))
    counts = ["fetches", "ok", "not_found", "server_error", "other_status", "failed"]
    return (
        spark.read.parquet(partials)
        .groupBy("window_start", "window_end")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    )


# -- page ingestion ------------------------------------------------------------


RECORD_COLUMNS = ["run_id", "url", "fetched_at", "raw_address", "address", "unit_details", "price_text", "sqft_text",
                  "included", "included_count"]


def page_ingest_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing records upserted per (run_id, url) as detail pages arrive; the latest fetch wins."""
    records = f"{work}/records"
    staging = f"{work}/staging"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parsed_pages(batch)
        fresh = pages.records_from_parsed(parsed).join(parsed.select("run_id", "url", "fetched_at"), ["run_id", "url"])
        runs = _batch_ids(fresh, "run_id")
        if not runs:
            return
        merged = fresh.select(*RECORD_COLUMNS)
        if path_exists(spark, records):
            stored = spark.read.parquet(records).where(F.col("run_id").isin(runs)).select(*RECORD_COLUMNS)
            merged = stored.unionByName(merged)
        best = F.max_by(F.struct(*RECORD_COLUMNS), F.col("fetched_at"))
        merged = merged.groupBy("run_id", "url").agg(best.alias("r")).select("r.*")
        stage = f"{staging}/batch={batch_id}"
        merged.write.mode("overwrite").parquet(stage)
        spark.read.parquet(stage).write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(records)

    run_stream(file_stream(spark, source, LISTING_PAGES, files_per_batch), handle, f"{work}/checkpoint",
               "page_ingest")
    if not path_exists(spark, records):
        return pages.extract_listings(spark.createDataFrame([], LISTING_PAGES)).drop("unit_parts")
    return spark.read.parquet(records).select(
        "run_id", "url", "raw_address", "address", "unit_details", "price_text", "sqft_text", "included",
        "included_count",
    )


# -- landed pages -----------------------------------------------------------------


LINKS = "run_id bigint, search_id bigint, skip int, fetched boolean, urls array<string>"
DETAILS = "run_id bigint, url string, fetched_at timestamp_ntz, parsed boolean"


def _land(rows: DataFrame, landing: str, batch_id: int, schema: str) -> list[int]:
    """Write a batch's parsed rows; returns the runs they belong to."""
    path = f"{landing}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return [int(r) for r in _batch_ids(rows.sparkSession.read.schema(schema).parquet(path), "run_id")]


def _first_to_redo(landed: DataFrame, batch_id: int, touched: list[int]) -> int:
    """The earliest run that a batch changes: one it brings pages of, or whose page size it lowers.

    A search's page size is its smallest offset in any run, so a page of a later
    run can show that an earlier one has a gap.
    """
    before = search.page_sizes(landed.where(F.col("batch") < batch_id)).withColumnRenamed("page_size", "old_size")
    sizes = search.page_sizes(landed).join(before, "search_id", "left")
    resized = sizes.where(~F.col("page_size").eqNullSafe(F.col("old_size")))
    earliest = landed.join(resized, "search_id", "left_semi").agg(F.min("run_id")).first()[0]
    return min([*touched, earliest] if earliest is not None else touched)


def listing_change_feed(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """``appeared`` / ``gone`` events at each stay boundary across the complete runs, once each."""
    landing, events = f"{work}/landing", f"{work}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _land(search.parse_search_pages(batch), landing, batch_id, LINKS)
        if not touched:
            return
        landed = spark.read.schema(f"{LINKS}, batch bigint").parquet(landing)
        crawl = search.SearchCrawl(landed, keep=False, parsed=True)
        complete = crawl.run_completeness().where("complete").select("run_id")
        snap = crawl.snapshot().join(complete, "run_id", "left_semi").select("run_id", "url")
        order = replay.RunOrder(spark, complete.select("run_id", F.lit(None).cast("timestamp_ntz").alias("run_ts")))
        seq = order.df.select("run_id", "seq")
        cur = snap.join(seq, "run_id").select("url", "seq", "run_id")
        prev = cur.select("url", (F.col("seq") + 1).alias("seq"))
        appeared = cur.join(prev, ["url", "seq"], "left_anti").select("run_id", "url", F.lit("appeared").alias("event"))
        gone = (
            prev.where(F.col("seq") <= order.n)
            .join(cur, ["url", "seq"], "left_anti")
            .join(seq, "seq")
            .select("run_id", "url", F.lit("gone").alias("event"))
        )
        first = _first_to_redo(landed, batch_id, touched)
        # A row without an event for each run, so that a run's old events go even
        # where none takes their place.
        runs = crawl.run_completeness().select("run_id", F.lit(None).alias("url"), F.lit(None).alias("event"))
        out = appeared.unionByName(gone).unionByName(runs).where(F.col("run_id") >= first)
        out.write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(events)

    run_stream(file_stream(spark, source, SEARCH_PAGES, files_per_batch), handle, f"{work}/checkpoint",
               "change_feed")
    if not path_exists(spark, events):
        return spark.createDataFrame([], "run_id bigint, url string, event string")
    found = spark.read.parquet(events).where(F.col("event").isNotNull())
    return found.select(F.col("run_id").cast("bigint"), "url", "event")


def lifecycle_stream(
    spark: SparkSession,
    search_source: str,
    listing_source: str,
    work: str,
    crawl_runs: DataFrame,
    live_state: DataFrame,
    lost_state: DataFrame,
    allow_partial: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Live and Lost after the latest applied run, kept current as search and detail pages arrive.

    A page that arrives late changes its run and the runs after it. Writes the membership after every applied run to ``<work>/state`` (by
    run) and the runs skipped as incomplete to ``<work>/skipped``.
    """
    links_dir, details_dir = f"{work}/links", f"{work}/details"
    state_dir, runs_dir = f"{work}/state", f"{work}/runs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        listings = pages.parsed_pages(batch.where("detail")).select("run_id", "url", "fetched_at", "parsed")
        touched = _land(search.parse_search_pages(batch.where("NOT detail")), links_dir, batch_id, LINKS)
        touched += _land(listings, details_dir, batch_id, DETAILS)
        if not touched:
            return
        landed = spark.read.schema(f"{LINKS}, batch bigint").parquet(links_dir)
        first = _first_to_redo(landed, batch_id, touched)
        todo = landed.where(F.col("run_id") >= first)
        if todo.isEmpty():
            return
        crawl = search.SearchCrawl(todo, sizes=search.page_sizes(landed), keep=False, parsed=True)
        comp = crawl.run_completeness()
        comp = comp.join(crawl_runs.select("run_id", F.col("started_at").alias("run_ts")), "run_id")
        applied = comp if allow_partial else comp.where("complete")
        comp.select("run_id", F.col("complete")).write.mode("overwrite").options(**DYNAMIC).partitionBy(
            "run_id"
        ).parquet(runs_dir)

        before = []
        if path_exists(spark, runs_dir):
            marks = spark.read.parquet(runs_dir).where(F.col("run_id") < first)
            if not allow_partial:
                marks = marks.where("complete")
            before = [r["run_id"] for r in marks.select("run_id").collect()]
        if before and path_exists(spark, f"{state_dir}/run_id={max(before)}"):
            base = spark.read.parquet(f"{state_dir}/run_id={max(before)}")
            live0 = _as_state(spark, base.where("state = 'live'"), LIVE)
            lost0 = _as_state(spark, base.where("state = 'lost'"), LOST)
        elif before:
            live0, lost0 = spark.createDataFrame([], LIVE), spark.createDataFrame([], LOST)
        else:
            live0, lost0 = live_state, lost_state

        order = replay.RunOrder(spark, applied.select("run_id", "run_ts"))
        if order.n == 0:
            return
        ids = order.df.select("run_id")
        snaps = crawl.snapshot().join(ids, "run_id", "left_semi")
        details = spark.read.schema(DETAILS).parquet(details_dir).where(F.col("run_id") >= first)
        latest = details.groupBy("run_id", "url").agg(F.max_by("parsed", "fetched_at").alias("parsed"))
        got = latest.where("parsed").select("run_id", "url")
        iv = replay.intervals(live0, lost0, snaps, got, order)
        replay.per_run(iv, order.df).write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(
            state_dir
        )

    searches = file_stream(spark, search_source, SEARCH_PAGES, files_per_batch).withColumn("detail", F.lit(False))
    listings = file_stream(spark, listing_source, LISTING_PAGES, files_per_batch).withColumn("detail", F.lit(True))
    arriving = searches.unionByName(listings, allowMissingColumns=True)
    run_stream(arriving, handle, f"{work}/checkpoint", "lifecycle")
    empty = spark.createDataFrame([], "url string, state string, first_seen timestamp_ntz, lost_date timestamp_ntz")
    if not path_exists(spark, state_dir):
        return empty
    # A run that later pages made incomplete keeps its folder but no longer counts.
    marks = spark.read.parquet(runs_dir)
    last = (marks if allow_partial else marks.where("complete")).agg(F.max("run_id")).first()[0]
    if last is None or not path_exists(spark, f"{state_dir}/run_id={last}"):
        return empty
    return spark.read.parquet(f"{state_dir}/run_id={last}").select("url", "state", "first_seen", "lost_date")


def skipped_runs(spark: SparkSession, work: str) -> DataFrame:
    """Runs the lifecycle stream skipped because their snapshot was incomplete."""
    return spark.read.parquet(f"{work}/runs").where(~F.col("complete")).select("run_id")


def _as_state(spark: SparkSession, rows: DataFrame, schema: StructType) -> DataFrame:
    cols = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*cols)


__all__ = [
    "fetch_health_windows",
    "page_ingest_stream",
    "listing_change_feed",
    "lifecycle_stream",
    "skipped_runs",
]
