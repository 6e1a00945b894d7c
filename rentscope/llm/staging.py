"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentscope.sources.workspace import new_job_dir


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and what is
    used more than once is computed once. The folders may be emptied when the
    results that were built from them are written.
    """
    session = frame.sparkSession
    path = new_job_dir(session, name)
    frame.write.parquet(path)
    return session.read.schema(frame.schema).parquet(path)
