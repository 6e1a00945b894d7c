"""Array helpers that keep expensive per-row work from being evaluated twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column | str, alias: str, *keep: Column | str) -> DataFrame:
    """One row per non-null element of ``array``, with the ``keep`` columns.

    A plain ``explode`` makes the optimizer infer ``size(array) > 0`` and
    push that condition below the projections that compute ``array``, which
    inlines (and so repeats) the whole computation, a JSON parse or a
    Python UDF, inside the filter. ``explode_outer`` infers nothing, and the
    NULL check on the generated column cannot move below the generator.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the setting ``rentscope.parse.partitions`` says.

    Parsing HTML or JSON is only as parallel as its input. Set this where a
    table lies in fewer files than there are cores; unset, the rows stay where
    they were read and page bodies are never shuffled.
    """
    partitions = df.sparkSession.conf.get("rentscope.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
