"""Labelled output for inspection: rows tagged with a label, printed or streamed to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str) -> DataFrame:
    """The rows with a leading ``label`` column, to tell several printed outputs apart."""
    return df.select(F.lit(label).alias("label"), "*")


def show_labelled(df: DataFrame, label: str, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch DataFrame under ``label``."""
    labelled(df, label).show(n, truncate=False)


def console_stream(df: DataFrame, label: str, checkpoint: str, mode: str = "append"):
    """Start a streaming query printing every micro-batch to the driver's console under ``label``."""
    return (
        labelled(df, label)
        .writeStream.format("console")
        .outputMode(mode)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .start()
    )
