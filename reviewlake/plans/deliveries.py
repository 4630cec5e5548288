"""A review table that grows by deliveries, with ids that never change.

Every delivery is cleaned on its own and stored in a folder of its own, with the digests of
all rows it brought and the ids of the users and products that it introduced. A list of
completed deliveries is written last, so one that was cut off leaves no trace and can be
taken in again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.cleaning import valid_reviews
from reviewlake.operators.ordering import global_row_number
from reviewlake.session import materialize
from reviewlake.sources.tables import REVIEWS_SCHEMA

DONE = "delivery int, folder string"
SCHEMAS = {"digests": "digest binary", "users": "key string, id long", "items": "key string, id long",
           "reviews": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEWS_SCHEMA.fields) + ", user_id long, item_id long"}


def completed(spark: SparkSession, store: str) -> dict[int, str]:
    """Folders of the deliveries that were taken in, by number."""
    try:
        return dict(spark.read.schema(DONE).parquet(f"{store}/completed").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store (``reviews``, ``users``, ``items`` or ``digests``) over all deliveries, with their numbers."""
    rows = spark.createDataFrame([], f"{SCHEMAS[table]}, delivery int")
    for delivery, folder in completed(spark, store).items():
        rows = rows.unionByName(spark.read.schema(SCHEMAS[table]).parquet(f"{store}/{folder}/{table}").withColumn("delivery", F.lit(delivery)))
    return rows


def _digest(rows: DataFrame) -> Column:
    """Equal for rows that agree in every column but the id, nulls included."""
    types = dict(rows.dtypes)
    same = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if types[c] == "double" else F.col(c) for c in rows.columns if c != "review_id"]
    return F.unhex(F.sha2(F.to_json(F.struct(*same)).cast("binary"), 256))


def _extended(known: DataFrame, kept: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """New entries of a dictionary, numbered on in the order of their first review, and the whole dictionary."""
    known = known.select("key", "id")
    first = kept.groupBy(F.col(key).alias("key")).agg(F.min("review_id").alias("first"))
    fresh = materialize(first.join(known, first["key"].eqNullSafe(known["key"]), "left_anti"))
    new = materialize(global_row_number(fresh, ["first"], name="place").select("key", (F.col("place") - 1 + known.count()).alias("id")))
    return new, known.unionByName(new)


def take_in_delivery(spark: SparkSession, rows: DataFrame, store: str, delivery: int) -> None:
    """Clean a delivery of reviews and add it to the store.

    Rows that equal an earlier one in all columns but ``review_id`` are dropped, whether that
    one was kept or not, then rows without a valid rating or text. Users and products keep
    the ids they have; new ones are numbered on without gaps. A delivery that was taken in
    already changes nothing.
    """
    if delivery in completed(spark, store):
        return
    marked = materialize(rows.withColumn("digest", _digest(rows)))
    firsts = materialize(marked.groupBy("digest").agg(F.min("review_id").alias("review_id"))
                         .join(stored(spark, store, "digests").select("digest"), on="digest", how="left_anti"))
    kept = materialize(valid_reviews(marked.drop("digest").join(firsts.select("review_id"), on="review_id", how="left_semi")))
    folder = f"deliveries/{delivery}-{uuid.uuid4().hex[:12]}"
    numbered = kept
    for table, key, name in (("users", "reviewerID", "user_id"), ("items", "asin", "item_id")):
        new, known = _extended(stored(spark, store, table), kept, key)
        new.write.parquet(f"{store}/{folder}/{table}")
        known = known.select("key", F.col("id").alias(name))
        numbered = numbered.join(known, numbered[key].eqNullSafe(known["key"])).drop("key")
    numbered.select(*[f.name for f in REVIEWS_SCHEMA.fields], "user_id", "item_id").write.parquet(f"{store}/{folder}/reviews")
    firsts.select("digest").write.parquet(f"{store}/{folder}/digests")
    spark.createDataFrame([(delivery, folder)], DONE).coalesce(1).write.mode("append").parquet(f"{store}/completed")
