"""Headered CSV files read with Spark's CSV reader into a feed.

For one export split into files that share a header.  Every column is read
as text (no type inference, so codes keep their leading zeros), standard
quoting applies (a doubled quote is one quote character; quoted line breaks
stay in the value), and malformed records are kept and flagged instead of
failing the read.  Files with different headers are read line by line
instead (``emberline.sources.csv_text``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.ranking import global_row_number
from emberline.sources.csv_text import working_name
from emberline.sources.feed import POSITION, Feed, as_feed

CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class CsvFeed:
    """The feed read from CSV files, and its malformed records (file, record
    text) so they can be counted and quarantined."""

    feed: Feed
    malformed: DataFrame


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The column names of the header line (no data is scanned)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_csv_feed(spark: SparkSession, path: str, multi_line: bool = True) -> CsvFeed:
    """Read headered CSV files as feed rows.

    ``src_row`` follows file order: files by path, then position in the file.
    ``multi_line`` keeps quoted line breaks inside values; it makes each file
    a single read task, so turn it off for very large files without them.
    """
    names = header_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(schema)
        # a file whose header differs from the first one's fails the read
        .option("header", True).option("enforceSchema", False).option("escape", '"').option("multiLine", multi_line)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_in_split"))
    )
    # position = rank of (file, split start, order within the split), numbered
    # without a single-task window
    positioned = global_row_number(raw, ["_file", "_block", "_in_split"], POSITION, "bigint")
    renamed = positioned.select(
        POSITION, "_file", CORRUPT, *[F.col(f"`{n}`").alias(working_name(n)) for n in names])
    malformed = renamed.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("file_name"), POSITION, F.col(CORRUPT).alias("record"))
    return CsvFeed(as_feed(renamed.drop("_file", CORRUPT)), malformed)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of CSV files (file_name, line_number, line) for
    ``emberline.sources.csv_text``.  Unlike a multi-line CSV read, a large file
    is split over many tasks: lines are numbered within each split, and the
    counts of the splits before are added.  The lines are kept in the checkpoint
    folder, as a second read could split the files elsewhere."""
    read = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).checkpoint(eager=True)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file_name", "split").agg(F.count("*").alias("lines"), F.min("place").alias("first")).select(
        "file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    numbered = read.join(splits, ["file_name", "split"]).withColumn("line_number", F.col("place") + F.col("offset"))
    mark = F.when(F.col("line_number") == 1, F.regexp_replace("line", "^\uFEFF", "")).otherwise(F.col("line"))
    return numbered.select("file_name", "line_number", mark.alias("line"))
