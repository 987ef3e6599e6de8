"""Mixes sources into one training order by weights that change over time.

Every source gets a share of the training words by its weight, at most
MOST_REPEATS times its own size; what a full source cannot take is shared again among
the others. A source's weight may rise or fall during training. Its
integral over time says how many of the source's words are due by each moment;
turned round, it gives every document the moment at which its words are due,
and documents are sorted by that position.

Documents of a source queue in an order given by a hash of their id. The queue
positions come from sums over fixed hash buckets, so a source that holds most
documents is spread over many tasks.

Empty cases: a null text has size 0 and is never taken; documents without a
source form a source of their own, the last one. Rows that repeat an id, and rows
without one, are documents of their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinstrain.sources.tables import read_table

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: For the same sources, the weight at the start and at the end of training, relative to its mean.
RAMPS = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5))
#: Words to train on, as a multiple of all words.
AMOUNT = 1.5
MOST_REPEATS = 2
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """For sources (source, source_size), the words to take from each as `target`, and its ramp.

    The full sources are those with the least size for their weight. In that order,
    the level (words for each unit of weight) is found where the sources before are
    full and the rest share what remains.
    """
    every, cycle = Window.partitionBy(), lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))
    limit = MOST_REPEATS * F.col("source_size")
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).select(
        "source", "source_size", cycle(WEIGHTS).alias("weight"), cycle([r[0] for r in RAMPS]).alias("begin"), cycle([r[1] for r in RAMPS]).alias("end"),
        (AMOUNT * F.sum("source_size").over(every)).alias("amount"),
    )
    fuller = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(fuller.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumns({"full": full, "rest": rest})
    reached = F.col("full") + limit / F.col("weight") * F.col("rest") >= F.col("amount")
    level = F.min(F.when(reached, F.struct("full", ((F.col("amount") - F.col("full")) / F.col("rest")).alias("level")))).over(every)["level"]
    return levels.withColumn("target", F.least(level * F.col("weight"), limit.cast("double"))).select("source", "source_size", "target", "begin", "end")


def due_moment(part: Column, begin: Column, end: Column) -> Column:
    """When a share `part` of a source's words is due, if its weight runs evenly from `begin` to `end` over the time 0 to 1."""
    due = part * (begin + end) / 2
    return 2 * due / (begin + F.sqrt(begin * begin + 2 * (end - begin) * due))


def plan_mix(docs: DataFrame, *carried: Column) -> DataFrame:
    """Plans the mix of `docs` (doc_id, source, text).

    Returns doc_id, the columns `carried`, source, size, source_size, target and positions, the moments from 0
    to 1 at which the document is trained on; it is empty for a document that is not taken.
    """
    mark = F.xxhash64("doc_id")
    more = docs.select(*carried).columns
    sized = docs.select("doc_id", *carried, "source", word_count(F.col("text")).alias("size"), mark.alias("mark"), F.pmod(mark, F.lit(BUCKETS)).alias("bucket")).checkpoint()
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = buckets.select("source", "bucket", (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("before"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")))
    starts = before.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select("b.*", "source_size", "target", "begin", "end")
    inner = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("mark", "doc_id", *more).rowsBetween(Window.unboundedPreceding, 0))
    queued = sized.withColumn("inner", inner - F.col("size") / 2).alias("q").join(starts.alias("s"), F.expr("q.source <=> s.source AND q.bucket = s.bucket"))
    middle = F.col("before") + F.col("inner")
    turns = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: k * F.col("source_size") + middle), lambda due: due < F.col("target")
    )
    positions = F.when(F.col("size") > 0, F.transform(turns, lambda due: due_moment(due / F.col("target"), F.col("begin"), F.col("end"))))
    return queued.select(
        "doc_id", *more, "q.source", "size", "source_size", "target", F.coalesce(positions, F.array().cast("array<double>")).alias("positions")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of `docs` in training order, each as often as the mix takes it, with their `position`."""
    given = docs.drop("position")
    # Equal rows have one key, under which the row is kept once, while the plan takes each of them.
    values = [x for c in given.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]  # a hash passes over nulls
    keys = [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(("_a", "_b"))]
    rows = given.select(*keys, F.struct("*").alias("_row")).groupBy("_a", "_b").agg(F.first("_row").alias("_row"))
    plan = plan_mix(docs, *keys).select("_a", "_b", F.explode("positions").alias("position"))
    return rows.join(plan, ["_a", "_b"]).select("_row.*", "position").orderBy("position", "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes from it, in order of first use."""
    plan = plan_mix(read_table(spark, tables_dir, "documents")).withColumn("position", F.try_element_at("positions", F.lit(1)))
    taken = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "position").orderBy(F.col("position").asc_nulls_last(), "doc_id")
