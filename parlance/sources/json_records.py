"""Landed JSON records read with a schema inferred from the records themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SEPARATOR = "\x1e"


def json_infer(spark: SparkSession, records: DataFrame, folder: str, text_col: str = "payload",
               sampling_ratio: float = 1.0) -> DataFrame:
    """Land the JSON text column under ``folder`` and read it back with an inferred schema.

    Records are separated by a control character that JSON text cannot contain, so
    bodies written over several lines stay whole.

    Inference is a distributed job over the landed records (``sampling_ratio`` < 1
    samples them on large inputs). Records that are not valid JSON land in
    ``_corrupt_record``; Spark refuses a query that reads only that column from
    the raw files, so select it together with another column (or write the
    result first).
    """
    records.select(records[text_col].alias("value")).where("value IS NOT NULL").write.mode("overwrite").option(
        "lineSep", RECORD_SEPARATOR
    ).text(folder)
    return (
        spark.read.option("samplingRatio", str(sampling_ratio))
        .option("lineSep", RECORD_SEPARATOR)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(folder)
    )
