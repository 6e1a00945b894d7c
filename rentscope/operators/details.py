"""How the advertised details of listings develop over their fetches.

Both reports read one record per (run, url) from the pages of new listings and
of later visits alike. A failed fetch gives no record: it says nothing about a
listing's details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ["raw_address", "price_text", "sqft_text", "included"]


def listing_versions(records: DataFrame) -> DataFrame:
    """One row per unbroken stretch of fetches of a URL that agree in all details.

    Values are compared as they are: NULL equals NULL but not an empty text, and
    lists have to agree in order and repeats. Details that return after a change
    form a new version. ``changed`` names what differs from the version before.
    """
    by_run = Window.partitionBy("url").orderBy("run_id")
    before = F.lag(F.struct(*DETAILS)).over(by_run)
    seen = records.select("url", "run_id", *DETAILS).withColumn("before", before)
    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in DETAILS]
    changed = F.when(F.col("before").isNotNull(), F.array_compact(F.array(*differs)))
    seen = seen.withColumn("changed", changed).drop("before")
    starts = F.col("changed").isNull() | (F.size("changed") > 0)
    seen = seen.withColumn("version_no", F.count_if(starts).over(by_run).cast("int"))
    versions = seen.groupBy("url", "version_no").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("fetches"),
        F.min_by(F.struct(*DETAILS, "changed"), "run_id").alias("first"),
    )
    following = F.lead("first_run_id").over(Window.partitionBy("url").orderBy("version_no"))
    return versions.select(
        "url",
        "version_no",
        "first_run_id",
        "last_run_id",
        following.alias("next_run_id"),
        "fetches",
        *[F.col(f"first.{name}") for name in DETAILS],
        F.coalesce("first.changed", F.array().cast("array<string>")).alias("changed"),
    )


def extraction_gaps(records: DataFrame) -> DataFrame:
    """Per run and field: records without a value, beside the share in all earlier runs.

    A missing element, an empty text and an empty list are missing values. A field
    that suddenly lacks values points to a change of the site's pages.
    """
    missing = {name: F.col(name).isNull() | (F.col(name) == "") for name in DETAILS if name != "included"}
    missing["included"] = F.col("included").isNull() | (F.size("included") == 0)
    per_run = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(missing[name]).alias(name) for name in DETAILS]
    )
    fields = per_run.unpivot(["run_id", "records"], DETAILS, "field", "missing")
    # One row per run and field.
    earlier = Window.partitionBy("field").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return fields.select(
        "run_id",
        "field",
        "records",
        "missing",
        (F.col("missing") / F.col("records")).alias("missing_share"),
        (F.sum("missing").over(earlier) / F.sum("records").over(earlier)).alias("earlier_share"),
    )
