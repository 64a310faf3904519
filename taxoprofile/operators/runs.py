"""Status log of batch runs: latest outcome, restart candidates and totals.

The log is append-only and rows may arrive out of time order, so every rule orders by
``noted_at`` and never by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of an outcome when two rows share a time: FAIL over SKIP over OK.
STATUS_WEIGHTS = {"OK": 1, "SKIP": 2, "FAIL": 3}


def _weight(status):
    expr = F.lit(0)
    for name, w in STATUS_WEIGHTS.items():
        expr = F.when(status == name, F.lit(w)).otherwise(expr)
    return expr


def latest_run_status(notes: DataFrame) -> DataFrame:
    """Latest outcome per (sample, stage, rank); equal times rank FAIL over SKIP over OK."""
    rows = notes.distinct().filter(F.col("status") != "START")
    weight = _weight(F.col("status"))
    best = F.max(F.struct(F.col("noted_at"), weight.alias("w"), F.col("status"), F.col("message")))
    return (
        rows.groupBy("sample", "stage", "rank")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("attempts"))
        .select("sample", "stage", "rank", F.col("_b.status").alias("status"), F.col("_b.message").alias("message"),
                F.col("_b.noted_at").alias("noted_at"), F.col("attempts").cast("bigint"))
    )


def resume_batch(notes: DataFrame) -> DataFrame:
    """Samples whose last attempt failed ('failed') or stopped after a START ('interrupted')."""
    rows = notes.distinct()
    is_start = (F.col("status") == "START")
    last_start = (
        rows.filter(is_start & (F.col("stage") == "kraken2"))
        .groupBy("sample").agg(F.max("noted_at").alias("_since"))
    )
    attempt = rows.join(last_start, "sample", "left").filter(
        F.col("_since").isNull() | (F.col("noted_at") >= F.col("_since"))
    )
    # Among rows of one time, an outcome is logged after its START.
    latest = F.max(F.struct(F.col("noted_at"), (~is_start).alias("_done"), F.col("status"), F.col("input")))
    summary = attempt.groupBy("sample").agg(
        F.max((F.col("status") == "FAIL").cast("int")).alias("_failed"),
        latest.alias("_last"),
    )
    reason = (
        F.when(F.col("_failed") == 1, F.lit("failed"))
        .when(F.col("_last.status") == "START", F.lit("interrupted"))
    )
    return summary.select("sample", F.col("_last.input").alias("input"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def notes_summary(notes: DataFrame) -> DataFrame:
    """Processed samples, FAIL events and all samples of a stored status log."""
    rows = notes.distinct()
    return rows.agg(
        F.count_distinct(F.when((F.col("stage") == "bracken") & (F.col("status") != "START"), F.col("sample"))).cast("bigint").alias("processed"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failed"),
        F.count_distinct("sample").cast("bigint").alias("samples"),
    )
