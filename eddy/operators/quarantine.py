"""Write a job's rows once and split them into accepted rows and rejects.

Rows carry a ``reason`` column: null for an accepted row, else why it was
rejected. One write, partitioned by outcome, serves both tables, so the work
that produced the rows is not repeated for the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOME = "outcome"


def write_outcomes(df: DataFrame, folder: str) -> None:
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    df.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(folder)


def read_outcome(spark: SparkSession, folder: str, schema: T.StructType, outcome: str) -> DataFrame:
    """Rows of one outcome ('accepted' or 'rejected'); empty when there are none."""
    full = T.StructType(schema.fields + [T.StructField(OUTCOME, T.StringType())])
    return (spark.read.schema(full).option("basePath", folder)
            .parquet(folder).where(F.col(OUTCOME) == F.lit(outcome)).drop(OUTCOME))


def split_outcomes(df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) after writing ``df`` once below ``folder``."""
    write_outcomes(df, folder)
    spark = df.sparkSession
    return (read_outcome(spark, folder, df.schema, "accepted"),
            read_outcome(spark, folder, df.schema, "rejected"))
