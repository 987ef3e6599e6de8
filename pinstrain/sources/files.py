"""Writers and readers for job outputs: Parquet tables, CSV tables, JSON score files.

Every writer replaces its output whole (`mode('overwrite')`), so a job
stopped part-way and run again leaves one run's rows, never a mix.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pinstrain.functions.text import strip_text
from pinstrain.operators.ranking import with_position

log = logging.getLogger(__name__)

# CSV options: quotes doubled inside quoted fields, as spreadsheets do. Null is
# written as an empty field, which reads back as null; an empty text would
# read back as null too, so tables that hold empty texts use a null marker.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",  # the writer trims values by default
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",  # microseconds and offset, so instants survive
}
NULL_MARKER = "\\N"


def csv_write_options(null_value: str = "") -> dict[str, str]:
    """CSV writer options, with `null_value` written for null."""
    return {**_CSV_OPTIONS, "nullValue": null_value, "emptyValue": '""'}


def csv_read_options(null_value: str = "") -> dict[str, str]:
    """CSV reader options matching `csv_write_options`."""
    return {**_CSV_OPTIONS, "nullValue": null_value, "emptyValue": ""}


SCORES_SCHEMA = StructType(
    [StructField("pincode", StringType()), StructField("EMA_i", DoubleType()), StructField("z_score", DoubleType())]
)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Writes Parquet, replacing the folder; returns the rows written.

    The count comes from the written files, so a task retried after a lost
    executor cannot inflate it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = df.sparkSession.read.parquet(path).count()
    log.info("wrote %d rows to %s", rows, path)
    return rows


def write_csv_table(df: DataFrame, path: str, single_file: bool = False, null_value: str = "") -> None:
    """Writes CSV with a header, replacing the folder; one file only for bounded outputs.

    With `single_file` the rows keep the order they have in `df`. Pass
    `null_value=NULL_MARKER` when the table holds empty texts.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**csv_write_options(null_value)).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str, null_value: str = "", multi_line: bool = False) -> DataFrame:
    """A CSV table written by `write_csv_table`, read with an explicit schema.

    Values with line breaks need `multi_line`, which reads every file in one
    task, so it is for bounded tables.
    """
    return spark.read.options(**csv_read_options(null_value)).option("multiLine", multi_line).schema(schema).csv(path)


def write_scores_lines(scores: DataFrame, path: str, order: list[Column]) -> int:
    """Scores as JSON Lines in `order`, doubles at full precision; returns the records written."""
    scores.select("pincode", "EMA_i", "z_score").orderBy(*order).write.mode("overwrite").json(path)
    return scores.sparkSession.read.schema(SCORES_SCHEMA).json(path).count()


def write_scores_array(scores: DataFrame, path: str, order: list[Column], pincode_as_number: bool = True) -> int:
    """Scores as one JSON array of records, one record per line, in `order`.

    An array is a single document, so it is one file; the score table is
    bounded by the pincode domain.
    """
    # A pincode goes out as a JSON number only when that keeps every digit
    # (no leading zero); otherwise, or when asked, as JSON text.
    as_text = F.regexp_extract(F.to_json(F.array("pincode")), r"^\[(.*)\]$", 1)
    as_number = F.col("pincode").rlike("^[1-9][0-9]{0,17}$")
    pin = F.when(F.lit(pincode_as_number) & as_number, F.col("pincode")).otherwise(as_text)
    ranked = with_position(scores.select("pincode", "EMA_i", "z_score"), order, "_pos")
    last = ranked.agg(F.max("_pos")).scalar()
    values = F.regexp_extract(
        F.to_json(F.struct("EMA_i", "z_score"), {"ignoreNullFields": "false"}), r"^\{(.*)$", 1
    )
    record = F.concat(F.lit('{"pincode":'), pin, F.lit(","), values)
    lines = ranked.select(
        "_pos",
        F.concat(
            F.when(F.col("_pos") == 1, F.lit("[\n")).otherwise(F.lit("")),
            record,
            F.when(F.col("_pos") == last, F.lit("\n]")).otherwise(F.lit(",")),
        ).alias("value"),
    )
    lines.repartition(1).sortWithinPartitions("_pos").select("value").write.mode("overwrite").text(path)
    return scores.sparkSession.read.schema(SCORES_SCHEMA).option("multiLine", "true").json(path).count()


def read_scores_json(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Scores from JSON Lines or from a JSON array; pincode as trimmed text without '.0'."""
    # With a named encoding, a pincode written as a number is taken from the text at hand; otherwise
    # Spark goes back to the file for each one.
    raw = spark.read.schema(SCORES_SCHEMA).options(multiLine=multi_line, encoding="UTF-8").json(path)
    pincode = strip_text(F.substring_index(strip_text("pincode"), ".", 1))
    return raw.select(pincode.alias("pincode"), "EMA_i", "z_score")


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Lines of the text files under `root`: file_path, block (where the file's split starts), seq, line (bytes).

    seq grows along a block. It depends on how the scan is split, so store
    the result before numbering it with `number_lines`.
    """
    text = spark.read.options(lineSep="\n", recursiveFileLookup="true", pathGlobFilter=pattern).text(root)
    return text.select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file_path"),  # a plus stands for itself in a path
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast("binary").alias("line"),
    )


def number_lines(stored: DataFrame, across_files: bool = False) -> DataFrame:
    """Stored lines of `read_text_lines` with line_no, from 1 in each file, or through all files in name order.

    Only one row per block is sorted to find where its numbers start.
    """
    blocks = stored.groupBy("file_path", "block").agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    order = Window.orderBy("file_path", "block") if across_files else Window.partitionBy("file_path").orderBy("block")
    before = F.coalesce(F.sum("_lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file_path", "block", (before + 1 - F.col("_first")).alias("_shift"))
    return stored.join(starts, ["file_path", "block"]).select(
        "file_path", (F.col("seq") + F.col("_shift")).alias("line_no"), "line"
    )


def read_scores_lines(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Scores from JSON Lines with line_no, their position in the written order; `store` takes the numbered lines."""
    read_text_lines(spark, path, "*.json").write.mode("overwrite").parquet(store)
    record = F.from_json(F.col("line").cast("string"), SCORES_SCHEMA)
    return number_lines(spark.read.parquet(store), across_files=True).select("line_no", record.alias("r")).select("line_no", "r.*")
