"""Advancing the Live and Lost listing tables by one crawl run.

Live holds the listings visible in the latest applied snapshot, Lost the
listings that vanished. For one run with snapshot ``S`` (its visible URLs),
extracted records ``E`` and start time ``run_ts``:

* a Live URL still in ``S`` stays Live, its row unchanged (never refreshed);
* a Live URL missing from ``S`` moves to Lost with ``lost_date = run_ts``;
* a URL of ``S`` not in Live is new: it joins Live with ``first_seen =
  run_ts`` if its page was extracted, else it is in neither table (it will
  be new again next run). Lost is not consulted, so a returning listing is
  new again and gets a fresh ``first_seen``;
* a Lost URL seen again in ``S`` leaves Lost, whether or not it was extracted;
* Live rows without a URL vanish.

Every step is a semi or anti join on ``url`` plus a keep-last reduction, so
one run costs a few shuffles of the state keyed by URL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.params import LOST_STATUS
from rentscope.schemas import LIVE_COLUMNS, LOST_COLUMNS


def wall_clock(value: _dt.datetime | Column | None) -> Column:
    """A local time as it stands, whatever time zone the driver or the session is in."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def keep_last(df: DataFrame, order: list[str], key: str = "url") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values (compared in turn).

    A partial aggregate, so a key repeated many times is reduced before the
    shuffle. Rows equal on ``order`` are interchangeable for the caller.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("_r")).select([F.col(f"_r.{c}").alias(c) for c in cols])


def dedup_keep_last_lost(lost: DataFrame) -> DataFrame:
    """Lost history reduced to one row per URL: latest ``lost_date``, then latest ``first_seen``."""
    return keep_last(lost.where(F.col("url").isNotNull()), ["lost_date", "first_seen"])


def prior_live(live: DataFrame) -> DataFrame:
    """Saved Live rows with a URL, one per URL (latest ``first_seen`` wins)."""
    return keep_last(live.where(F.col("url").isNotNull()), ["first_seen"])


def state_keys(live: DataFrame) -> DataFrame:
    return live.where(F.col("url").isNotNull()).select("url").distinct()


def snapshot_keys(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("url").where(F.col("url").isNotNull()).distinct()


def new_urls(snapshot: DataFrame, live: DataFrame) -> DataFrame:
    """Snapshot URLs that are not in Live (Lost is not consulted)."""
    return snapshot_keys(snapshot).join(state_keys(live), "url", "left_anti")


def lost_urls(snapshot: DataFrame, live: DataFrame) -> DataFrame:
    """Live URLs missing from the snapshot."""
    return state_keys(live).join(snapshot_keys(snapshot), "url", "left_anti")


def still_live(live: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Live rows (with a URL) still visible in the snapshot, unchanged; repeats kept."""
    return live.where(F.col("url").isNotNull()).join(snapshot_keys(snapshot), "url", "left_semi")


def newly_lost(live: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Live rows (with a URL) no longer visible in the snapshot; repeats kept."""
    return live.where(F.col("url").isNotNull()).join(snapshot_keys(snapshot), "url", "left_anti")


def drop_reappeared(lost: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Lost rows whose URL is not visible again in the snapshot; repeats kept."""
    return lost.join(snapshot_keys(snapshot), "url", "left_anti")


def stamp_first_seen(
    snapshot: DataFrame, live: DataFrame, records: DataFrame, run_ts
) -> DataFrame:
    """New URLs with an extracted record, all stamped with the run's time.

    Returns the record columns plus ``first_seen``.
    """
    fresh = new_urls(snapshot, live)
    return records.join(fresh, "url", "left_semi").withColumn("first_seen", wall_clock(run_ts))


def stamp_lost(live: DataFrame, snapshot: DataFrame, run_ts, status: str = LOST_STATUS) -> DataFrame:
    """Live rows that vanished, with ``lost_date`` = the run's time and the lost status text."""
    return newly_lost(live, snapshot).withColumns({"lost_date": wall_clock(run_ts), "status": F.lit(status)})


def live_union(carried: DataFrame, new: DataFrame) -> DataFrame:
    """Carried-over rows then new rows, aligned by column name, tagged by ``source``."""
    return carried.withColumn("source", F.lit("carried")).unionByName(
        new.withColumn("source", F.lit("new")), allowMissingColumns=True
    )


def lost_union(history: DataFrame, new: DataFrame) -> DataFrame:
    """Kept Lost history then newly lost rows, aligned by column name, tagged by ``source``."""
    return history.withColumn("source", F.lit("history")).unionByName(
        new.withColumn("source", F.lit("new")), allowMissingColumns=True
    )


def _conform(df: DataFrame, columns: list[str], schema_df: DataFrame) -> DataFrame:
    types = dict(schema_df.dtypes)
    out = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c).cast(types[c]).alias(c))
        else:
            out.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*out)


def advance_state(
    live: DataFrame,
    lost: DataFrame,
    snapshot: DataFrame,
    new_records: DataFrame,
    run_ts,
    status: str = LOST_STATUS,
) -> tuple[DataFrame, DataFrame]:
    """The next Live and Lost tables after one run.

    ``new_records`` holds the run's extracted (and possibly enriched)
    listing records keyed by ``url``; only those of new URLs are used. The
    results have the full Live and Lost schemas, are unique on ``url`` and
    disjoint.
    """
    prior = prior_live(live)
    carried = still_live(prior, snapshot)
    added = stamp_first_seen(snapshot, prior, new_records, run_ts)
    next_live = _conform(carried, LIVE_COLUMNS, live).unionByName(_conform(added, LIVE_COLUMNS, live))
    history = drop_reappeared(lost.where(F.col("url").isNotNull()), snapshot)
    gone = stamp_lost(prior, snapshot, run_ts, status)
    next_lost = dedup_keep_last_lost(
        _conform(history, LOST_COLUMNS, lost).unionByName(_conform(gone, LOST_COLUMNS, lost))
    )
    return next_live, next_lost


def membership(next_live: DataFrame, next_lost: DataFrame) -> DataFrame:
    """One row per URL in either table: state, first_seen, lost_date (NULL when live)."""
    return next_live.select(
        "url", F.lit("live").alias("state"), "first_seen", F.lit(None).cast("timestamp_ntz").alias("lost_date")
    ).unionByName(next_lost.select("url", F.lit("lost").alias("state"), "first_seen", "lost_date"))


# Check SQL (DuckDB, tables as views) for the distinct saved Live URLs.
STATE_KEYS_SQL = """
SELECT DISTINCT url FROM live_state WHERE url IS NOT NULL
"""

# Check SQL (DuckDB) for the Lost history reduced to its latest row per URL.
DEDUP_KEEP_LAST_SQL = """
SELECT url, first_seen, lost_date, status FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY lost_date DESC, first_seen DESC) AS rn
  FROM lost_state WHERE url IS NOT NULL)
WHERE rn = 1
"""
