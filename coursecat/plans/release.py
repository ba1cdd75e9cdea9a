"""Release the five models to outside users without naming trainers."""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coursecat.plans.jobs import model_frames
from coursecat.plans.trainers import UUID
from coursecat.sources.catalogue import Catalogue

RELEASE = "release"
TRAINER_KEY = "trainer_key"
PERSONAL = ("trainer_id_number", "trainer_id_type_code", "trainer_name", "emails", "year_of_birth", "age")
BLOCK = 64


def publish_dataset(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write the five models under ``release/`` with keys in place of trainers' uuids; return the trainers.

    A key is the HMAC-SHA256 of the uuid under ``secret``: the same in every release
    with that secret, and impossible to compute without it. Without a secret a random
    one is taken, so that releases cannot be linked. Blank stays blank in the trainers
    of a run. Trainers and the keys of a run are ordered by key, since an order by uuid
    would tell which key is whose. The five tables replace the last release together.
    """
    if secret == "":
        raise ValueError("an empty secret protects no one")
    cat = Catalogue(spark, root)
    frames = model_frames(cat, dt.date.today())  # only ages depend on the day, and they are left out
    inner, outer = _pads(spark, secret or secrets.token_hex(32))
    trainers = frames["trainers"].withColumns({"_inner": inner, "_outer": outer})
    frames["trainers"] = (trainers.withColumn(TRAINER_KEY, trainer_key(F.col(UUID)))
                          .select(TRAINER_KEY, *[c for c in frames["trainers"].columns if c not in (UUID, *PERSONAL)])
                          .orderBy(TRAINER_KEY))
    runs = frames["course_runs"]
    keys = F.array_sort(F.transform("trainer_uuids", lambda uuid: F.when(uuid == "", uuid).otherwise(trainer_key(uuid))))
    frames["course_runs"] = (runs.withColumns({"_inner": inner, "_outer": outer}).withColumn("trainer_uuids", keys)
                             .select(*runs.columns))
    cat.replace_together(frames, RELEASE)
    return cat.scan("trainers", namespace=RELEASE)


def trainer_key(uuid: Column) -> Column:
    """HMAC-SHA256 in hex, with the padded secret in the columns ``_inner`` and ``_outer``."""
    digest = F.sha2(F.concat(F.col("_inner"), F.encode(uuid, "UTF-8")), 256)
    return F.sha2(F.concat(F.col("_outer"), F.unhex(digest)), 256)


def _pads(spark: SparkSession, secret: str) -> tuple[Column, Column]:
    """The secret, padded for both hashes of an HMAC.

    It is read from a table of one row, since literals appear in plans and so in event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = tuple(bytearray(byte ^ mask for byte in key) for mask in (0x36, 0x5C))
    row = spark.createDataFrame([pads], "inner binary, outer binary")
    return row.select("inner").scalar(), row.select("outer").scalar()
