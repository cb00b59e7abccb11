"""Customer contact changes merged into a current table (one row per id), and into a
history of every id's versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.scan import neighbour_value
from eddy.session import stored
from eddy.streaming.committed import read_parts, replace_parts

CONTACT_COLUMNS = ["id", "name", "email", "fax_number", "country", "schema_version", "updated_at"]


def latest_per_id(changes: DataFrame, *same: str) -> DataFrame:
    """Per id the change with the greatest updated_at; ties to the greatest
    (schema_version, name, email, fax_number, country), null smallest.

    With further columns in ``same``, one change for each combination of id and these."""
    def nullable(c):
        return [F.col(c).isNotNull().alias(f"{c}_set"), F.col(c).alias(c)]

    pick = F.max(F.struct(
        F.col("updated_at"), *nullable("schema_version"), *nullable("name"),
        *nullable("email"), *nullable("fax_number"), *nullable("country"))).alias("w")
    return changes.groupBy("id", *[F.col(c).alias(f"_{c}") for c in same]).agg(pick).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in CONTACT_COLUMNS if c != "id"])


def merge_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert: new ids are inserted, changed ids take their latest change, and
    merging the same changes again yields the same table."""
    merged = changes.select(*CONTACT_COLUMNS)
    if current is not None:
        merged = current.select(*CONTACT_COLUMNS).unionByName(merged)
    return latest_per_id(merged)


# The history keeps every change, also those that start no version: one that arrives late may
# part two equal ones. Ids are dealt over parts, and a merge rewrites the parts it touches.
HISTORY_SCHEMA = ("id bigint, name string, email string, fax_number string, country string, "
                  "schema_version int, updated_at timestamp, valid_to timestamp, part int")
HISTORY_PARTS = 64
# valid_to of a current version; changes that start no version have none.
FOREVER = "9999-12-31 00:00:00"
_VALUES = ["name", "email", "fax_number", "country", "schema_version"]


def merge_history(changes: DataFrame, table: str, parts: int = HISTORY_PARTS) -> None:
    """Fit changes into the stored history, in whatever order and however often they come.

    ``parts`` must stay the same for a table.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    new = stored(latest_per_id(changes.select(*CONTACT_COLUMNS), "updated_at").select("*", part), "contact-changes")
    if new.isEmpty():
        return
    old = read_parts(changes.sparkSession, table, HISTORY_SCHEMA, "part").join(
        F.broadcast(new.select("part").distinct()), "part", "left_semi")
    rows = stored(latest_per_id(old.select(*CONTACT_COLUMNS).unionByName(new.drop("part")), "updated_at"),
                  "contact-versions")
    day, values = F.to_date("updated_at"), F.struct(*_VALUES)
    versions = stored(neighbour_value(rows, ["id"], "updated_at", day, values).withColumn(
        "starts", ~F.col("neighbour").eqNullSafe(values)).drop("neighbour"), "contact-versions")
    starts = neighbour_value(versions.where("starts"), ["id"], "updated_at", day, F.col("updated_at"),
                             following=True).withColumn("valid_to", F.coalesce("neighbour", F.lit(FOREVER).cast(
                                 "timestamp")))
    both = starts.unionByName(versions.where("not starts"), allowMissingColumns=True)
    replace_parts(both.select(*CONTACT_COLUMNS, "valid_to", part), table, "part")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row for each version: its values, and from and (if it is over) to when it was valid."""
    rows = read_parts(spark, table, HISTORY_SCHEMA, "part").where("valid_to is not null")
    return rows.select("id", *_VALUES, F.col("updated_at").alias("valid_from"), F.nullif(
        "valid_to", F.lit(FOREVER).cast("timestamp")).alias("valid_to"))
