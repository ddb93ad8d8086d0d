"""Utilities for document spans, represented as [`start`, `end`) intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import DOCUMENT_KEY


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent spans, with `aggregates` per merged span."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("_opens", F.col("start") > prev_max_end)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*DOCUMENT_KEY, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("_run")
    )
