"""Writing validated rows and report lines of batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def staged_outcomes(classified: DataFrame, out: str) -> DataFrame:
    """Validated rows, written in one pass and read back.

    Accepted rows land in ``<out>/decoded/outcome=accepted``, rejected ones in
    ``outcome=quarantine``; only those keep their source text.
    """
    spark = classified.sparkSession
    rejected = F.col("reason").isNotNull()
    if "value" in classified.columns:
        classified = classified.withColumn("value", F.when(rejected, F.col("value")))
    outcome = F.when(rejected, "quarantine").otherwise("accepted")
    classified = classified.withColumn("outcome", outcome)
    classified.write.partitionBy("outcome").parquet(f"{out}/decoded")
    return spark.read.schema(classified.schema).parquet(f"{out}/decoded")


def accepted_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("outcome") == "accepted")


def written_report(lines: DataFrame, out: str) -> DataFrame:
    """Report rows, written as a table in ``<out>/rows`` and as plain text in ``<out>/text``."""
    lines.write.parquet(f"{out}/rows")
    rows = lines.sparkSession.read.schema(lines.schema).parquet(f"{out}/rows")
    rows.select("line").write.text(f"{out}/text")
    return rows
