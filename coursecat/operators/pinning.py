"""Materialise a frame that several branches of one plan read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from coursecat.session import shared_folder


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The frame is written as Parquet under the folder that ``spark.checkpoint.dir``
    names and read back, so later branches read the columns they need from shared
    storage and a lost executor does not force recomputation.
    """
    path = f"{shared_folder(df.sparkSession)}/pinned-{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
