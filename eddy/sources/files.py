"""File readers: text files as numbered lines, and trip CSV files.

Both take a folder and read every file below it with a declared schema, so no
type is ever inferred. A folder laid out as ``<column>=<value>/`` sub-folders
gives that column back from the folder names (declared as text).

Line numbers are exact without sending a file to one task: every split of a
file is read by its own task, rows keep their order inside a split, and the
number of lines in the earlier splits of the same file (a table with one row
per split) is added to each row's position inside its split. The lines are stored
once with their positions, since a second scan may cut the files elsewhere.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.trips import decimal_or_null
from eddy.operators.joins import lookup_join
from eddy.session import stored

# Raw trip CSV fields; lat and lon are typed afterwards by a strict decimal rule.
TRIP_CSV_TEXT_SCHEMA = "dt string, lat string, lon string, base string"


def _folder_columns(names: tuple[str, ...]) -> str:
    return "".join(f", {n} string" for n in names)


def number_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_no`` (1-based position in its file) to rows straight from a file scan.

    ``lines`` must come directly from the reader (no shuffle in between) and carry
    ``_file`` and ``_block`` (file path and split start from ``_metadata``).
    """
    tagged = stored(lines.withColumn("_mid", F.monotonically_increasing_id()), "numbered-lines")
    blocks = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block")
                               .rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("_file", "_block", "_first",
                           F.coalesce(earlier, F.lit(0)).alias("_before"))
    numbered = lookup_join(tagged, starts, ["_file", "_block"], "inner")
    line_no = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn("line_no", line_no.cast("int")).drop(
        "_mid", "_first", "_before", "_file", "_block")


def read_text_lines(spark: SparkSession, folder: str,
                    folder_columns: tuple[str, ...] = ("source",)) -> DataFrame:
    """Every line of every text file below ``folder``: folder columns, line_no, line.

    Lines end at a newline; a carriage return right before it belongs to the line
    break and is removed. Tabs, other blanks and empty lines are kept.
    """
    raw = (spark.read.schema("value string" + _folder_columns(folder_columns))
           .option("lineSep", "\n").option("recursiveFileLookup", False).text(folder))
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(value)
    scanned = raw.select(*folder_columns, line.alias("line"),
                         F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"))
    return number_lines(scanned).select(*folder_columns, "line_no", "line")


def read_trip_csv(spark: SparkSession, folder: str,
                  folder_columns: tuple[str, ...] = ("file",), cache: bool = False) -> DataFrame:
    """Pickups from CSV files with a header line, typed by the declared schema
    (persisted when ``cache``).

    The first line of each file is its header. Empty lines are skipped; a line of blanks
    is a row with that text as dt (Spark's own CSV reader would skip it too). Quoted
    fields are unquoted, missing fields are null and extra fields ignored; lat and lon
    are null unless the field, trimmed, is a plain decimal number. dt and base stay text
    as written.
    """
    lines = number_lines(spark.read.schema("value string" + _folder_columns(folder_columns))
                         .text(folder).select(*folder_columns, "value",
                                              F.col("_metadata.file_path").alias("_file"),
                                              F.col("_metadata.file_block_start").alias("_block")))
    blank = F.struct(F.col("value").alias("dt"), *[
        F.lit(None).cast("string").alias(name) for name in ("lat", "lon", "base")])
    fields = F.when(F.col("value").rlike(r"\A[\x00-\x20]*\z"), blank).otherwise(
        F.from_csv("value", TRIP_CSV_TEXT_SCHEMA, {"mode": "PERMISSIVE"}))
    raw = lines.where("line_no > 1 and value != ''").select(*folder_columns, fields.alias("f")) \
        .select(*folder_columns, "f.*")
    typed = raw.select(*folder_columns, "dt",
                       decimal_or_null(F.col("lat")).alias("lat"),
                       decimal_or_null(F.col("lon")).alias("lon"), "base")
    # Later clustering steps read the typed rows several times.
    return typed.persist(StorageLevel.MEMORY_AND_DISK) if cache else typed
