"""How the rental market moves: advertised prices over time and units that come back.

Stored pages give a price each time a listing was fetched. These steps line up
such dated values with runs or weeks. Per URL or unit there is at most one row
for each run before a window is formed, however many listings share a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.joins import lookup_join
from rentscope.operators.history import Spells, parse_price, run_date, week_start
from rentscope.operators.lifecycle import prior_live
from rentscope.operators.replay import RunOrder

UNIT = ["unit_address", "unit_name"]


def price_changes(rows: DataFrame, order: RunOrder, live: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fetches that show another price than the Live row the listing had before that run.

    ``rows`` are the intervals of :func:`rentscope.operators.replay.interval_rows`,
    ``live`` the saved Live table and ``fetches`` listing records. A Live row keeps
    the price it was added with, so a lasting change shows at every later fetch.
    """
    # One row per run: how many runs had been applied before it.
    runs = fetches.select("run_id").distinct().join(order.df.select("run_id", "seq"), "run_id", "full")
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run_id", F.coalesce(F.max("seq").over(earlier), F.lit(0)).alias("seq"))

    carried = rows.where("state = 'live'").select("url", "from_seq", "to_seq", "first_seen", "price_text")
    saved = prior_live(live).select(
        "url", F.lit(0).alias("from_seq"), F.lit(0).alias("to_seq"), "first_seen", "price_text"
    )
    carried = carried.unionByName(saved).withColumnRenamed("price_text", "carried_price_text")
    shown = fetches.select("run_id", "url", F.col("price_text").alias("fetched_price_text")).join(runs, "run_id")
    return (
        shown.join(carried, "url")
        .where(F.col("seq").between(F.col("from_seq"), F.col("to_seq")))
        .where(~F.col("carried_price_text").eqNullSafe(F.col("fetched_price_text")))
        .select(
            "run_id",
            "url",
            "first_seen",
            "carried_price_text",
            "fetched_price_text",
            parse_price(F.col("carried_price_text")).alias("carried_price"),
            parse_price(F.col("fetched_price_text")).alias("fetched_price"),
        )
    )


def rent_trends(snapshot: DataFrame, fetches: DataFrame, live: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listings on offer and their median rent per week, area and number of bedrooms.

    A listing's rent in a week is what its latest fetch up to that Sunday showed,
    or else its saved Live row. ``snapshot`` holds the complete runs only.
    """
    weekly = snapshot.select(week_start(run_date("run_id")).alias("week_start"), "url").distinct()
    priced = fetches.select(
        "url",
        run_date("run_id").alias("day"),
        F.lit(None).cast("date").alias("week_start"),
        F.struct("price_text").alias("fetched"),
    )
    asked = weekly.select(
        "url",
        F.date_add("week_start", 6).alias("day"),
        "week_start",
        F.lit(None).cast("struct<price_text:string>").alias("fetched"),
    )
    # On the Sunday itself a fetch comes before the week that asks for it.
    so_far = Window.partitionBy("url").orderBy("day", F.col("week_start").asc_nulls_first())
    latest = F.last("fetched", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    rents = priced.unionByName(asked).withColumn("latest", latest).where("week_start is not null")

    saved = prior_live(live).select("url", F.col("price_text").alias("saved_text"))
    places = catalog.where("url is not null").select("url", "area", "bedrooms").dropDuplicates(["url"])
    text = F.when(F.col("latest").isNotNull(), F.col("latest.price_text")).otherwise(F.col("saved_text"))
    return (
        rents.join(saved, "url", "left")
        .join(places, "url", "left")
        .withColumn("rent", parse_price(text).cast("double"))
        .groupBy("week_start", "area", "bedrooms")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("rent").alias("priced"),
            F.percentile("rent", 0.5).alias("median_rent"),
        )
    )


def listing_units(records: DataFrame, live: DataFrame) -> DataFrame:
    """Address and unit details of each URL: its latest record, or else its saved Live row."""
    latest = records.groupBy("url").agg(F.max_by(F.struct("address", "unit_details"), "run_id").alias("own"))
    saved = prior_live(live).select(
        "url", F.struct("address", F.array_join("unit_parts", ", ").alias("unit_details")).alias("saved")
    )
    units = latest.join(saved, "url", "full").select("url", F.coalesce("own", "saved").alias("unit"))
    return units.select("url", "unit.*").where("address <> ''")


def relisted_units(spells: Spells, records: DataFrame, live: DataFrame) -> DataFrame:
    """URLs whose unit had been on offer under another URL that was gone by then.

    A URL's own stays end after its first one began, so they never count as the
    earlier offer. Stays are reduced to one row per unit and run before they are
    put in order: a building whose units carry no name is no hot spot.
    """
    units = listing_units(records, live)
    units = units.withColumns({UNIT[0]: F.lower("address"), UNIT[1]: F.lower(F.coalesce("unit_details", F.lit("")))})
    stays = spells.table().join(units, "url")
    ended = stays.where("end_run_id is not null").groupBy(*UNIT, F.col("end_run_id").alias("run_id"))
    ended = ended.agg(F.min("url").alias("gone_url"))
    began = stays.where("spell_no = 1")
    starts = began.select(*UNIT, F.col("first_run_id").alias("run_id")).distinct()
    earlier = Window.partitionBy(*UNIT).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    gone = F.when(F.col("gone_url").isNotNull(), F.struct(F.col("run_id").alias("end"), "gone_url"))
    previous = (
        starts.withColumn("asked", F.lit(True))
        .join(ended, [*UNIT, "run_id"], "full")
        .withColumn("previous", F.last(gone, ignorenulls=True).over(earlier))
        .where("asked and previous is not null")
        .select(*UNIT, F.col("run_id").alias("first_run_id"), "previous")
    )
    return lookup_join(began, previous, [*UNIT, "first_run_id"], "inner").select(
        "url",
        "address",
        "unit_details",
        F.col("previous.gone_url").alias("previous_url"),
        F.col("previous.end").alias("previous_end_run_id"),
        F.col("first_run_id").alias("relisted_run_id"),
        F.datediff(run_date("first_run_id"), run_date(F.col("previous.end"))).alias("days_gone"),
    )


def price_band(rent: F.Column) -> F.Column:
    """Number of digits and leading two digits of an amount in cents; it never falls as the rent rises."""
    cents = (rent * 100).cast("bigint").cast("string")
    return F.length(cents) * 100 + F.substring(cents, 1, 2).cast("int")


def rent_commute_frontier(live: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live listings that no other with as many bedrooms beats on both rent and travel time.

    ``live`` holds Live rows; those without a planned trip or a readable rent are
    no candidates. Listings equal in both values stay or go together.

    Each rent keeps its fastest trip before anything is put in order, and bands of
    rents are pruned side by side, so no task sorts a whole group.
    """
    rooms = catalog.where("url IS NOT NULL").select("url", "bedrooms").dropDuplicates(["url"])
    listed = live.where("transit_status = 'ok'").select(
        "url",
        "address",
        parse_price(F.col("price_text")).alias("rent"),
        F.col("shortest.duration_sec").alias("duration_sec"),
        F.col("shortest.transfers").alias("transfers"),
    )
    listed = listed.where("rent IS NOT NULL AND duration_sec IS NOT NULL").join(rooms, "url", "left")
    # Listings without a number of bedrooms are a group of their own.
    listed = listed.withColumn("rooms", F.coalesce("bedrooms", F.lit(-1)))
    fastest = listed.groupBy("rooms", "rent").agg(F.min("duration_sec").alias("duration_sec"))
    fastest = fastest.withColumn("band", price_band(F.col("rent")))
    lower = Window.partitionBy("rooms").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = fastest.groupBy("rooms", "band").agg(F.min("duration_sec").alias("best"))
    bands = bands.select("rooms", "band", F.min("best").over(lower).alias("best_below"))
    cheaper = Window.partitionBy("rooms", "band").orderBy("rent").rowsBetween(Window.unboundedPreceding, -1)
    beaten_by = F.least("best_below", F.min("duration_sec").over(cheaper))
    frontier = (
        fastest.join(bands, ["rooms", "band"])
        .withColumn("beaten_by", beaten_by)
        .where("beaten_by IS NULL OR duration_sec < beaten_by")
        .select("rooms", "rent", "duration_sec")
    )
    kept = lookup_join(listed, frontier, ["rooms", "rent", "duration_sec"], "inner")
    return kept.select("url", "address", "bedrooms", "rent", "duration_sec", "transfers")
