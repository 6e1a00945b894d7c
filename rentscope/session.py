"""Spark session defaults for rentscope jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (try_* functions are used where
# input may be bad), adaptive execution for skewed keys such as one building
# holding many listings, and UTC so wall-clock timestamps never shift.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "rentscope",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the rentscope defaults.

    ``conf`` entries override the defaults. On a cluster leave ``master``
    unset so the submitting environment decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_CONF)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
