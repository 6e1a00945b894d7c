"""Listing lifecycle analytics over the stored run snapshots.

The questions the crawl data exists to answer: how many listings appear each
week, how long they stay, which areas turn over fastest, how quickly they
disappear and at what price, and which come back. They all read a *spells*
table: one row per unbroken stay of a URL across the complete runs (an
incomplete run counts as neither presence nor absence).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators.lifecycle import dedup_keep_last_lost
from rentscope.operators.replay import RunOrder


def run_date(run_id: str | F.Column) -> F.Column:
    """The calendar date of a run (``run_id`` is ``yyyymmdd``)."""
    col = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.to_date(col.cast("string"), "yyyyMMdd")


def week_start(date_col: F.Column) -> F.Column:
    """The Monday starting the week of a date."""
    return F.date_trunc("week", date_col).cast("date")


def complete_runs(completeness: DataFrame) -> DataFrame:
    """Runs whose snapshot is complete (``run_ts`` is not needed here)."""
    return completeness.where("complete").select("run_id", F.lit(None).cast("timestamp_ntz").alias("run_ts"))


class Spells:
    """Unbroken stays of each URL across the complete runs, numbered 1..N."""

    def __init__(self, spark: SparkSession, snapshot: DataFrame, completeness: DataFrame):
        self.order = RunOrder(spark, complete_runs(completeness))
        runs = self.order.df
        seen = snapshot.select("run_id", "url").distinct().join(runs.select("run_id", "seq"), "run_id")
        by_url = Window.partitionBy("url").orderBy("seq")
        seen = seen.withColumn("_g", F.col("seq") - F.row_number().over(by_url))
        stays = seen.groupBy("url", "_g").agg(F.min("seq").alias("a"), F.max("seq").alias("b"))
        ids = runs.select("seq", "run_id")
        out = (
            stays.join(ids.select(F.col("seq").alias("a"), F.col("run_id").alias("first_run_id")), "a")
            .join(ids.select(F.col("seq").alias("b"), F.col("run_id").alias("last_run_id")), "b")
            .join(ids.select((F.col("seq") - 1).alias("b"), F.col("run_id").alias("end_run_id")), "b", "left")
        )
        self.df = out.select(
            "url",
            F.row_number().over(Window.partitionBy("url").orderBy("a")).cast("int").alias("spell_no"),
            "first_run_id",
            "last_run_id",
            "end_run_id",
            (F.col("b") - F.col("a") + 1).cast("int").alias("runs_seen"),
            F.col("a").alias("first_seq"),
            F.col("b").alias("last_seq"),
        )

    def table(self) -> DataFrame:
        """One row per (url, spell_no): first, last and ending run, and runs seen.

        ``end_run_id`` is the first complete run after the stay (the URL is
        absent there), NULL when the stay reaches the last complete run.
        """
        return self.df.drop("first_seq", "last_seq")


def _days_active(spells: Spells) -> F.Column:
    last = F.lit(spells.order.last_run).cast("bigint")
    end = F.coalesce(F.col("end_run_id"), last)
    return F.datediff(run_date(end), run_date("first_run_id")).cast("int")


def time_active(spells: Spells) -> DataFrame:
    """Days from each stay's first run to its end run (open stays: to the last complete run)."""
    return spells.df.select(
        "url",
        "spell_no",
        _days_active(spells).alias("days_active"),
        F.col("end_run_id").isNull().alias("open"),
    )


def weekly_new(spells: Spells) -> DataFrame:
    """Stays appearing in each Monday-starting week, and distinct URLs among them."""
    return (
        spells.df.withColumn("week_start", week_start(run_date("first_run_id")))
        .groupBy("week_start")
        .agg(F.count("*").alias("new_spells"), F.count_distinct("url").alias("new_urls"))
    )


def area_turnover(spells: Spells, catalog: DataFrame) -> DataFrame:
    """Share of stays that ended, per catalog area (unknown areas form one NULL group), ranked."""
    areas = catalog.select("url", "area").where(F.col("url").isNotNull()).dropDuplicates(["url"])
    per_area = (
        spells.df.join(areas, "url", "left")
        .groupBy("area")
        .agg(
            F.count("*").alias("spells"),
            F.count_if(F.col("end_run_id").isNotNull()).alias("closed_spells"),
        )
        .withColumn("turnover", F.col("closed_spells").cast("double") / F.col("spells"))
    )
    # One row per area, so ranking them needs no partitioning.
    rank = Window.orderBy(F.col("turnover").desc())
    return per_area.select(
        "area",
        F.col("spells").cast("bigint").alias("spells"),
        F.col("closed_spells").cast("bigint").alias("closed_spells"),
        "turnover",
        F.dense_rank().over(rank).cast("int").alias("turnover_rank"),
    )


def time_to_loss(active: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and mean of closed stays' durations in days."""
    closed = active.where(~F.col("open"))
    return closed.agg(
        F.count("*").cast("bigint").alias("closed_spells"),
        F.percentile("days_active", 0.5).cast("double").alias("p50_days"),
        F.percentile("days_active", 0.9).cast("double").alias("p90_days"),
        F.avg("days_active").cast("double").alias("mean_days"),
    )


def listing_survival(spells: Spells, catalog: DataFrame) -> DataFrame:
    """Share of listings still on offer after so many days, by bedrooms (Kaplan-Meier).

    Leaving open stays out would make stays look short: those that last are the
    ones still open. Here each counts among the listings at risk for as long as it
    was seen. Stays that began with the first run are left out, since they may
    have begun before it. One row per number of days after which a stay ended.
    """
    rooms = catalog.where("url IS NOT NULL").select("url", "bedrooms").dropDuplicates(["url"])
    stays = spells.df.where("first_seq > 1").withColumn("days", _days_active(spells)).join(rooms, "url", "left")
    per_day = stays.groupBy("bedrooms", "days").agg(
        F.count(F.lit(1)).alias("stays"), F.count("end_run_id").alias("ended")
    )
    # At most one row per group and number of days from here on.
    by_days = Window.partitionBy("bedrooms").orderBy("days")
    left = F.sum("stays").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("at_risk", left)
        .withColumn("still_listed", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
        .where("ended > 0")
        .select("bedrooms", "days", "at_risk", "ended", "still_listed")
    )


# Rank accuracy of the approximate percentiles: 1 / APPROX_ACCURACY of n.
APPROX_ACCURACY = 10_000


def time_to_loss_approx(active: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of closed stays (rank error 1/accuracy)."""
    closed = active.where(~F.col("open"))
    q = F.percentile_approx("days_active", [0.5, 0.9, 0.99], accuracy)
    return closed.agg(F.count("*").cast("bigint").alias("closed_spells"), q.alias("q")).select(
        "closed_spells",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
        F.col("q")[2].cast("int").alias("p99_days"),
    )


def parse_price(price_text: F.Column) -> F.Column:
    """A price text such as ``$2,300`` as decimal(12,2); NULL when no number remains."""
    digits = F.regexp_replace(price_text, r"[^0-9.]", "")
    return F.nullif(digits, F.lit("")).try_cast("decimal(12,2)")


def price_before_loss(lost: DataFrame) -> DataFrame:
    """The advertised price of each lost listing at its latest loss."""
    latest = dedup_keep_last_lost(lost)
    return latest.select("url", "price_text", parse_price(F.col("price_text")).alias("price"), "lost_date")


def reappeared(spells: Spells) -> DataFrame:
    """URLs with more than one stay: stays, first and last run, and complete runs spent away."""
    per_url = spells.df.groupBy("url").agg(
        F.count("*").alias("spells"),
        F.min("first_seq").alias("s0"),
        F.max("last_seq").alias("s1"),
        F.min_by("first_run_id", "spell_no").alias("first_run_id"),
        F.max_by("last_run_id", "spell_no").alias("last_run_id"),
        F.sum("runs_seen").alias("seen"),
    )
    return per_url.where(F.col("spells") > 1).select(
        "url",
        F.col("spells").cast("int").alias("spells"),
        "first_run_id",
        "last_run_id",
        (F.col("s1") - F.col("s0") + 1 - F.col("seen")).cast("int").alias("gone_runs"),
    )


def run_transitions(spark: SparkSession, snapshot: DataFrame, completeness: DataFrame) -> DataFrame:
    """Per complete run after the first: URLs new, still visible and gone since the previous one."""
    order = RunOrder(spark, complete_runs(completeness))
    runs = order.df.select("run_id", "seq")
    cur = snapshot.select("run_id", "url").distinct().join(runs, "run_id").select("url", "seq", F.lit(True).alias("now"))
    prev = cur.select("url", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("before"))
    both = cur.join(prev, ["url", "seq"], "full")
    counts = both.where(F.col("seq").between(2, order.n)).groupBy("seq").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("new_urls"),
        F.count_if(F.col("now") & F.col("before")).alias("still_urls"),
        F.count_if(F.col("now").isNull() & F.col("before")).alias("gone_urls"),
    )
    table = runs.where(F.col("seq") >= 2).join(
        runs.select((F.col("seq") + 1).alias("seq"), F.col("run_id").alias("prev_run_id")), "seq"
    )
    return table.join(counts, "seq", "left").select(
        "run_id",
        "prev_run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_urls", "still_urls", "gone_urls")],
    )


# Relative standard deviation asked of the distinct-count sketch; the error
# stays well inside 5% at about two and a half deviations.
DISTINCT_RSD = 0.01


def distinct_listings_approx(snapshot: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per Monday-starting week: approximate distinct visible URLs and the exact number of runs."""
    weekly = snapshot.withColumn("week_start", week_start(run_date("run_id")))
    return weekly.groupBy("week_start").agg(
        F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_urls"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
    )


# Size of a stored summary: 2 ** SKETCH_LOG2 registers, a standard error of some 0.7%.
SKETCH_LOG2 = 14


def store_run_sketches(snapshot: DataFrame, path: str) -> None:
    """Write a distinct-count summary of each run's URLs to its own partition of ``path``.

    Runs in ``snapshot`` replace their summaries; those of other runs stay.
    """
    per_run = snapshot.groupBy("run_id").agg(F.hll_sketch_agg("url", SKETCH_LOG2).alias("sketch"))
    per_run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def distinct_listings_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct URLs of every period from one run to another, from stored summaries."""
    runs = sketches.select(F.col("run_id").cast("bigint").alias("run_id"), "sketch")
    # One row per run; numbering them needs no partitioning.
    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("seq"))
    starts = numbered.select(F.col("run_id").alias("from_run_id"), F.col("seq").alias("from_seq"))
    spans = (
        runs.join(numbered, "run_id")
        .withColumn("from_seq", F.explode(F.sequence(F.lit(1), F.col("seq"))))
        .join(starts, "from_seq")
    )
    so_far = Window.partitionBy("from_run_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "from_run_id",
        F.col("run_id").alias("to_run_id"),
        (F.col("seq") - F.col("from_seq") + 1).cast("bigint").alias("runs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_urls"),
    )


# Check SQL (DuckDB) for the price of each lost listing at its latest loss.
PRICE_BEFORE_LOSS_SQL = """
SELECT url, price_text,
       TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS price,
       lost_date
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY lost_date DESC, first_seen DESC) AS rn
      FROM lost_state WHERE url IS NOT NULL)
WHERE rn = 1
"""
