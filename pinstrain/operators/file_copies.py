"""Files that hold mostly the same lines as another file.

Of every file, a sample of its different lines is looked up in all other files.
Lines are chosen by their hash, so equal lines are chosen alike and the part of the sample
that another file holds estimates the part of the whole file. Files of up to
SAMPLE lines are compared whole.

A line that very many files share would bring all of them together. So files first
meet by the rarer three quarters of a sample only: a file with half of
the sample must hold a quarter of it there. The common lines are looked up
for the pairs that are left.

All lines are shuffled once, as two numbers each. Only lines that some file has
in its sample are kept for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinstrain.settings import COUNT_COLUMNS

LINE_COLUMNS = ["date", "state", "district", "pincode", *COUNT_COLUMNS]
#: Lines of a file to compare. The standard error of a share of one half is then 0.5%.
SAMPLE = 10_000
LEAST_SHARE = 0.5
#: Lines that one task compares.
LINES_PER_TASK = 1_000_000
_RARE_PART = 0.75


def line_code(columns: list[str]) -> Column:
    """A hash of a line's raw texts, in which a null differs from every text."""
    return F.xxhash64(*(F.coalesce(c, F.lit("\0")) for c in columns))


def sampled_lines(named: DataFrame, sample: int) -> DataFrame:
    """The different lines of every file, without those that no file has in its sample.

    Returns file, line, lines (how many the file has), in_sample (of this file) and files (how many hold the line).
    """
    tasks = named.count() // LINES_PER_TASK + 1
    lines = named.select("file", line_code(["feed", *LINE_COLUMNS]).alias("line")).repartition(tasks, "line").distinct()
    sizes = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    chosen = F.pmod(F.xxhash64("line"), F.lit(1 << 30)) < F.lit(float(sample)) / F.col("lines") * (1 << 30)
    same_line = Window.partitionBy("line")
    return lines.join(F.broadcast(sizes), "file").select(
        "*", chosen.alias("in_sample"), F.count(F.lit(1)).over(same_line).alias("files"), F.max(chosen).over(same_line).alias("wanted")
    ).where("wanted").drop("wanted")


def files_with_copies(rows: DataFrame, sample: int = SAMPLE, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of files of one feed where `other_file` holds at least `least_share` of the lines of `source_file`.

    `rows` are tagged feed rows. Returns feed, source_file, other_file, lines (how many different
    lines source_file has) and share. Null file names count as no file.
    """
    named = rows.where("source_file IS NOT NULL").select("feed", "source_file", F.xxhash64("feed", "source_file").alias("file"), *LINE_COLUMNS)
    sampled = sampled_lines(named, sample).checkpoint()
    in_file = Window.partitionBy("file")
    ranked = sampled.where("in_sample").select(
        "file", "line", "lines", "files", F.count(F.lit(1)).over(in_file).alias("chosen"),
        F.row_number().over(in_file.orderBy("files", "line")).alias("place"),
    ).withColumn("rare", F.ceil(F.col("chosen") * _RARE_PART)).where("files > 1").checkpoint()
    other = sampled.where("files > 1").select("line", F.col("file").alias("other"))
    pair = ["file", "other"]
    met = ranked.where("place <= rare").join(other, "line").where("file != other").groupBy(*pair, "lines", "chosen", "rare")
    least = F.col("chosen") * least_share
    close = met.agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least - (F.col("chosen") - F.col("rare")))
    common = close.select(*pair).join(ranked.where("place > rare").select("file", "line"), "file")
    more = common.join(other, ["line", "other"]).groupBy(*pair).agg(F.count(F.lit(1)).alias("more"))
    found = F.col("found") + F.coalesce("more", F.lit(0))
    pairs = close.join(more, pair, "left").where(found >= least).select(*pair, "lines", (found / F.col("chosen")).alias("share"))
    names = named.select("feed", "source_file", "file").distinct()
    others = names.select(F.col("source_file").alias("other_file"), F.col("file").alias("other"))
    return pairs.join(names, "file").join(others, "other").select("feed", "source_file", "other_file", "lines", "share")
