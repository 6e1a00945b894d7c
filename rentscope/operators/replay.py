"""Live and Lost membership after every run, computed in one pass.

Applying runs one after another (see :mod:`rentscope.operators.lifecycle`)
only ever looks at one URL at a time, so the whole fold can be written per
URL in closed form instead of as a loop of jobs:

* number the applied runs 1..N and find each URL's *stays*: maximal
  stretches of consecutive applied runs whose snapshots hold it
  (gaps-and-islands: ``seq - row_number()`` is constant within a stretch);
* within a stay the URL is Live from the first run whose page was extracted
  (``first_seen`` = that run) to the end of the stay, and absent before it.
  A stay that starts at run 1 keeps a URL that was Live before run 1 Live
  from the start, with its old row;
* after a stay in which it was Live, the URL is Lost (``lost_date`` = the
  run after the stay) until its next stay begins;
* before its first stay, a URL that was Live before run 1 is Lost from run
  1; one that was only Lost stays Lost with its old row.

The result is a small set of intervals per URL, ``[from_seq, to_seq]`` with
a state and its ``first_seen`` and ``lost_date``. All work is keyed by URL
(at most one row per run per URL), so no task ever holds more than one
URL's history, and the run table, a handful of rows per crawl day, is the
only broadcast side.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators.lifecycle import dedup_keep_last_lost, prior_live, wall_clock
from rentscope.params import LOST_STATUS
from rentscope.schemas import LIVE_COLUMNS, LOST_COLUMNS


class RunOrder:
    """Applied runs numbered 1..N in run order.

    The run table has one row per crawl run, so it is collected to number
    it. As a local table its size is known to the planner.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame):
        rows = runs.select("run_id", "run_ts").orderBy("run_id").collect()
        self.rows = [(r["run_id"], r["run_ts"], i + 1) for i, r in enumerate(rows)]
        self.n = len(self.rows)
        self.first_ts = self.rows[0][1] if self.rows else None
        self.last_run = self.rows[-1][0] if self.rows else None
        columns = list(zip(*self.rows)) or [(), (), ()]
        table = pa.table(
            {
                "run_id": pa.array(columns[0], pa.int64()),
                "run_ts": pa.array([ts and ts.isoformat(sep=" ") for ts in columns[1]], pa.string()),
                "seq": pa.array(columns[2], pa.int32()),
            }
        )
        self.df = spark.createDataFrame(table).withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))


def stays(snapshots: DataFrame, extracted: DataFrame, runs: DataFrame) -> DataFrame:
    """Per URL, each unbroken stay: start ``a``, end ``b``, first extracted run ``e`` (seqs)."""
    seen = snapshots.select("run_id", "url").distinct().join(runs.select("run_id", "seq"), "run_id")
    got = extracted.select("run_id", "url").distinct().withColumn("has_e", F.lit(True))
    seen = seen.join(got, ["run_id", "url"], "left")
    order = Window.partitionBy("url").orderBy("seq")
    seen = seen.withColumn("_g", F.col("seq") - F.row_number().over(order))
    spells = seen.groupBy("url", "_g").agg(
        F.min("seq").alias("a"),
        F.max("seq").alias("b"),
        F.min(F.when(F.col("has_e"), F.col("seq"))).alias("e"),
    )
    nxt = Window.partitionBy("url").orderBy("a")
    return spells.select(
        "url",
        "a",
        "b",
        "e",
        F.lead("a").over(nxt).alias("next_a"),
        F.row_number().over(nxt).alias("stay_no"),
    )


def intervals(
    live: DataFrame,
    lost: DataFrame,
    snapshots: DataFrame,
    extracted: DataFrame,
    order: RunOrder,
) -> DataFrame:
    """State intervals per URL over the numbered runs.

    Columns: url, state, from_seq, to_seq, first_seen, lost_date, origin and
    origin_run. ``origin`` says where the row's content comes from:
    ``live0`` / ``lost0`` (the saved state before the first run) or ``new``
    (the record extracted in run ``origin_run``). ``moved`` marks Lost
    intervals entered from Live.
    """
    live0 = prior_live(live).select("url", F.col("first_seen").alias("live_fs"))
    lost0 = dedup_keep_last_lost(lost).select(
        "url", F.col("first_seen").alias("lost_fs"), F.col("lost_date").alias("lost_ld")
    )
    runs, n_runs = order.df, order.n
    ts = runs.select("seq", "run_id", "run_ts")
    sp = stays(snapshots, extracted, runs).join(live0, "url", "left")

    # Live part of each stay.
    carried = (F.col("a") == 1) & F.col("live_fs").isNotNull()
    live_iv = (
        sp.withColumn("ls", F.when(carried, F.lit(1)).otherwise(F.col("e")))
        .where(F.col("ls").isNotNull())
        .join(ts.select(F.col("seq").alias("e"), F.col("run_ts").alias("e_ts"), F.col("run_id").alias("e_run")),
              "e", "left")
        .select(
            "url",
            "ls",
            "b",
            "next_a",
            F.when(carried, F.col("live_fs")).otherwise(F.col("e_ts")).alias("first_seen"),
            F.when(carried, F.lit("live0")).otherwise(F.lit("new")).alias("origin"),
            F.when(carried, F.lit(None).cast("bigint")).otherwise(F.col("e_run")).alias("origin_run"),
        )
    )
    live_rows = live_iv.select(
        "url",
        F.lit("live").alias("state"),
        F.col("ls").alias("from_seq"),
        F.col("b").alias("to_seq"),
        "first_seen",
        F.lit(None).cast("timestamp_ntz").alias("lost_date"),
        "origin",
        "origin_run",
        F.lit(False).alias("moved"),
    )
    after = live_iv.where(F.col("b") < n_runs).join(
        ts.select((F.col("seq") - 1).alias("b"), F.col("run_ts").alias("gone_ts")), "b"
    )
    lost_after = after.select(
        "url",
        F.lit("lost").alias("state"),
        (F.col("b") + 1).alias("from_seq"),
        (F.coalesce(F.col("next_a"), F.lit(n_runs + 1)) - 1).alias("to_seq"),
        "first_seen",
        F.col("gone_ts").alias("lost_date"),
        "origin",
        "origin_run",
        F.lit(True).alias("moved"),
    )

    # Before the first stay: the saved state, moved to Lost at run 1 if it was Live.
    first_stay = sp.where(F.col("stay_no") == 1).select("url", F.col("a").alias("first_a"))
    saved = live0.join(lost0, "url", "full").join(first_stay, "url", "left")
    saved = saved.where(F.coalesce(F.col("first_a"), F.lit(n_runs + 1)) > 1).withColumn(
        "ts1", wall_clock(order.first_ts)
    )
    # Lost rows at run 1 are the saved Lost row and the Live row moved to Lost;
    # the later loss wins (then the later first_seen).
    from_live = F.struct(F.col("ts1"), F.col("live_fs"))
    from_lost = F.struct(F.col("lost_ld"), F.col("lost_fs"))
    use_live = F.col("live_fs").isNotNull() & (F.col("lost_ld").isNull() | (from_live >= from_lost))
    pre_lost = saved.select(
        "url",
        F.lit("lost").alias("state"),
        F.lit(1).alias("from_seq"),
        (F.coalesce(F.col("first_a"), F.lit(n_runs + 1)) - 1).alias("to_seq"),
        F.when(use_live, F.col("live_fs")).otherwise(F.col("lost_fs")).alias("first_seen"),
        F.when(use_live, F.col("ts1")).otherwise(F.col("lost_ld")).alias("lost_date"),
        F.when(use_live, F.lit("live0")).otherwise(F.lit("lost0")).alias("origin"),
        F.lit(None).cast("bigint").alias("origin_run"),
        F.col("live_fs").isNotNull().alias("moved"),
    )
    return live_rows.unionByName(lost_after).unionByName(pre_lost)


def interval_rows(iv: DataFrame, live: DataFrame, lost: DataFrame, records: DataFrame) -> DataFrame:
    """The intervals with the listing details that their rows carry.

    Details come from where the row did: the saved Live or Lost row, or the
    record extracted in ``origin_run``. They stay as they are from then on.
    ``records`` has ``run_id``, ``url`` and any of the Live columns; the result
    has these and ``status``.
    """
    details = [c for c in LIVE_COLUMNS if c in records.columns and c != "url"]

    def source(rows: DataFrame, origin: str, run: Column, status: Column) -> DataFrame:
        return rows.select(
            "url", F.lit(origin).alias("origin"), run.alias("origin_run"), *details, status.alias("saved_status")
        )

    none = F.lit(None).cast("string")
    rows = (
        source(prior_live(live), "live0", F.lit(0).cast("bigint"), none)
        .unionByName(source(dedup_keep_last_lost(lost), "lost0", F.lit(0).cast("bigint"), F.col("status")))
        .unionByName(source(records, "new", F.col("run_id"), none))
    )
    status = F.when(F.col("state") == "lost", F.when(F.col("origin") == "lost0", F.col("saved_status")).otherwise(LOST_STATUS))
    keyed = iv.withColumn("origin_run", F.coalesce("origin_run", F.lit(0).cast("bigint")))
    return keyed.join(rows, ["url", "origin", "origin_run"], "left").select(
        *iv.columns[: iv.columns.index("origin")], *details, status.alias("status")
    )


def full_rows_per_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Whole Live and Lost rows after every applied run, from :func:`interval_rows`."""
    each = rows.withColumn("seq", F.explode(F.sequence("from_seq", "to_seq")))
    columns = [c for c in LOST_COLUMNS if c != "url"]
    return each.join(runs.select("seq", "run_id"), "seq").select("run_id", "url", "state", *columns)


def per_run(iv: DataFrame, runs: DataFrame) -> DataFrame:
    """Membership after every applied run: run_id, url, state, first_seen, lost_date."""
    exploded = iv.select(
        "url",
        "state",
        "first_seen",
        "lost_date",
        F.explode(F.sequence(F.col("from_seq"), F.col("to_seq"))).alias("seq"),
    )
    return exploded.join(runs.select("seq", "run_id"), "seq").select(
        "run_id", "url", "state", "first_seen", "lost_date"
    )


def run_counts(iv: DataFrame, snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Per applied run: snapshot size, Live and Lost sizes, URLs added and moved to Lost.

    Sizes come from +1/-1 deltas at interval ends summed in run order, so the
    per-run membership is never materialised.
    """
    deltas = iv.select(
        "state",
        F.explode(
            F.array(
                F.struct(F.col("from_seq").alias("seq"), F.lit(1).alias("d")),
                F.struct((F.col("to_seq") + 1).alias("seq"), F.lit(-1).alias("d")),
            )
        ).alias("x"),
        "from_seq",
        "origin",
        "moved",
    )
    per_seq = deltas.groupBy(F.col("x.seq").alias("seq")).agg(
        F.sum(F.when(F.col("state") == "live", F.col("x.d")).otherwise(0)).alias("d_live"),
        F.sum(F.when(F.col("state") == "lost", F.col("x.d")).otherwise(0)).alias("d_lost"),
        F.count_if((F.col("x.d") == 1) & (F.col("state") == "live") & (F.col("origin") == "new")).alias("added"),
        F.count_if((F.col("x.d") == 1) & (F.col("state") == "lost") & F.col("moved")).alias("moved_out"),
    )
    sizes = (
        snapshots.select("run_id", "url")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("snapshot_count"))
    )
    order = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = runs.select("seq", "run_id").join(per_seq, "seq", "left").fillna(0, ["d_live", "d_lost", "added", "moved_out"])
    table = table.withColumns(
        {
            "live_count": F.sum("d_live").over(order),
            "lost_count": F.sum("d_lost").over(order),
        }
    )
    return table.join(sizes, "run_id", "left").select(
        "run_id",
        F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
        F.col("live_count").cast("bigint").alias("live_count"),
        F.col("added").cast("bigint").alias("new_count"),
        F.col("moved_out").cast("bigint").alias("newly_lost_count"),
        F.col("lost_count").cast("bigint").alias("lost_count"),
    )
