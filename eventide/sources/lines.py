"""Streams of raw text lines from a folder of arriving text files.

Each new file's lines become records ``value string`` in arrival order of the files;
lines are kept exactly as written (no trimming, case kept).  This is the shape of a
socket line source, so operators written against one accept the other unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, with_arrival: bool = True
) -> DataFrame:
    """Lines of the text files arriving in ``folder``; ``arrival_ts`` is the file's time.

    The file modification time is a replay-stable processing time: a restarted query
    sees the same value for the same line.
    """
    reader = spark.readStream.format("text").option("wholetext", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    if with_arrival:
        lines = lines.select("value", F.col("_metadata.file_modification_time").alias("arrival_ts"))
    return lines
