"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule: weights at equally spaced points from the
start to the end of training, linear in between. Its integral is the source's
weight in the whole mix, which sets the words to take from it. No source gives
more than a set number of times its own words; what it cannot give goes to the
others by weight.

Within a source, documents follow one another in the order of a hash, and a
second round follows the first where more words are asked for than there are.
The schedule's running integral says how many words the training has taken from
the source at any time; its inverse turns a document's place in that row of
words into its training position between 0 and 1.

Defined results: a null source is a source of its own and comes last; null and
empty texts have size 0 and take no words. Rows with the same id are separate
documents. Documents beyond what the mix needs take 0 words and have no
position. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.operators.ranking import global_row_number

SHARE = 1.5  # words of the mix, relative to all words
MOST_REPEATS = 2.0  # words taken from a source, relative to its own

# Schedules given to the sources in turn; their integrals are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))

_ROWS_PER_PART = 5_000


def schedule_sources(sizes: DataFrame) -> DataFrame:
    """``sizes`` (one row per source) plus ``schedule``, dealt in the order of the sources."""
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "_rank")
    dealt = F.array(*[F.array(*map(F.lit, own)) for own in SCHEDULES])
    return ranked.withColumn("schedule", dealt[((F.col("_rank") - 1) % len(SCHEDULES)).cast("int")]).drop("_rank")


def with_targets(sources: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, schedule`` plus ``areas`` (running integral of the schedule) and ``target``.

    Sources whose part by weight exceeds ``most`` times their size stop there;
    the rest is shared again, until no further source exceeds its limit.
    """
    steps = F.transform(
        F.slice("schedule", 2, F.size("schedule") - 1),
        lambda weight, i: (weight + F.get("schedule", i)) / 2 / (F.size("schedule") - 1),
    )
    running = F.aggregate(
        steps, F.array(F.lit(0.0)), lambda own, step: F.concat(own, F.array(F.element_at(own, -1) + step))
    )
    weighed = sources.withColumn("areas", running).withColumn("_weight", F.element_at("areas", -1)).checkpoint()
    limit = most * F.col("source_size")
    level, stopped = 0.0, -1
    wanted = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        over = (limit < F.col("_weight") * F.lit(level)) if stopped >= 0 else F.lit(False)
        fixed, open_weight, count = weighed.agg(
            F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("_weight"))), F.count_if(over)
        ).first()
        if count == stopped or not open_weight:
            break
        level, stopped = (wanted - fixed) / open_weight, count
    return weighed.withColumn("target", F.least(limit, F.col("_weight") * F.lit(level))).drop("_weight")


def assign_positions(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` (with ``doc_id, source, size``) plus ``source_size, target, taken, position, repeat_position``.

    A source's documents are split into parts by hash. Parts are summed first,
    so a large source is placed by many tasks at once.
    """
    parts = sized.count() // _ROWS_PER_PART + 1
    order = F.xxhash64("doc_id")
    dealt = sized.withColumn("_part", F.pmod(order, F.lit(parts)))
    before = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(F.col("source").alias("_s"), F.col("_part").alias("_p")).agg(F.sum("size").alias("_sum"))
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    given = offsets.join(sources.withColumnRenamed("source", "_source"), F.col("_s").eqNullSafe(F.col("_source"))).drop("_source")
    own = Window.partitionBy("source", "_part").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_start", F.coalesce(F.sum("size").over(own), F.lit(0))).join(
        given, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p"))
    )
    start, size, whole = F.col("_offset") + F.col("_start"), F.col("size"), F.round("target").cast("long")
    first = F.greatest(F.lit(0), F.least(size, whole - start))
    again = F.greatest(F.lit(0), F.least(size, whole - F.col("source_size") - start))
    return placed.select(
        *[F.col(name) for name in sized.columns],
        "source_size",
        "target",
        (first + again).cast("long").alias("taken"),
        F.when(first > 0, _position(start / F.col("target"))).alias("position"),
        F.when(again > 0, _position((start + F.col("source_size")) / F.col("target"))).alias("repeat_position"),
    )


def _position(share):
    """When training has taken this share of a source's words: the inverse of its running integral."""
    wanted = share * F.element_at("areas", -1)
    step = F.size(F.filter(F.slice("areas", 2, F.size("areas") - 2), lambda area: area <= wanted))
    rest = wanted - F.get("areas", step)
    width = 1 / (F.size("areas") - 1)
    low, high = F.get("schedule", step), F.get("schedule", step + 1)
    root = F.sqrt(F.greatest(F.lit(0.0), low * low + 2 * rest * (high - low) / width))
    return F.least(F.lit(1.0), step * width + F.when(rest > 0, 2 * rest / (low + root)).otherwise(0.0))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` in training order, with ``size`` and the columns of ``assign_positions``.

    Columns of ``docs`` with the names of these are replaced. ``text`` moves
    along only if the caller keeps it.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \t-\r]+")).cast("long")
    sized = docs.drop("source_size", "target", "taken", "position", "repeat_position").withColumn("size", words)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return assign_positions(sized, with_targets(schedule_sources(sizes))).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training mix takes from each document, and when."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position", "repeat_position"
    )
