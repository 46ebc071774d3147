"""Quality rules: robust multivariate outliers within each language and source.

Each document becomes a vector of transformed statistics: mean word length,
shares of symbols, repeated lines and repeated words, and text length. For
each group of a language and a source, the *minimum covariance determinant*
estimate describes the group's bulk: starting from the half of the documents
closest to the medians, mean and covariance are computed from the closest half,
distances are measured anew from them, and so on. Documents far from the bulk
in Mahalanobis distance are rejected.

Only DataFrame operations are used. A hot group costs no more than its rows:
means, products and distance histograms are sums that combine before any
shuffle. Small groups are judged by an estimate from all documents of their
language, and small languages by one from all documents; documents of large
groups take part in these wider estimates too.

Defined results: null languages and sources are groups of their own; documents
that fail the plain rules (too few words, mostly repeated words) are rejected
and take no part in the estimates. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.llm.text_statistics import with_word_statistics
from streakwise.session import shared_root

MIN_WORDS = 50
MIN_GROUP = 200  # documents that an estimate of a group's own needs
CORE = 0.5  # share of the documents that an estimate is computed from
ROUNDS = 4
CUTOFF = 60.0  # squared distance; a normal vector of five values hardly ever comes near it

# Each statistic and the standard deviation below which differences do not count.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.07),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.35),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
    "length": ("ln(n_words)", 0.5),
}
_NAMES = list(STATISTICS)
_PAIRS = [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[: i + 1]]

_BINS_PER_UNIT = 20  # of the logarithm of a squared distance


def reject_outliers(measured: DataFrame) -> DataFrame:
    """``measured`` plus ``distance`` and ``kept``.

    ``measured`` has the columns of ``with_word_statistics``, ``lang``,
    ``source`` and a boolean ``base_failed``. ``distance`` is the squared
    Mahalanobis distance, null where ``base_failed``.
    """
    shared_root(measured.sparkSession)
    own = measured.withColumns({name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in STATISTICS.items()})
    rows = _with_groups(own.checkpoint())
    usable = rows.where(~F.col("base_failed")).withColumn("_group", F.explode("_feeds"))
    estimate = _first_estimate(usable)
    for _ in range(ROUNDS):
        estimate = _estimate(_closest(_with_distance(usable, estimate))).checkpoint()
    judged = _with_distance(rows, estimate)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.withColumn("kept", kept).drop("_group", "_feeds", *_NAMES)


def _with_groups(rows: DataFrame) -> DataFrame:
    """``_group``, whose estimate judges a row, and ``_feeds``, the groups whose estimates the row takes part in.

    A group is a language and source, or a wider one where that is small. Wider
    groups are fed only where some row is judged by them.
    """
    small = lambda size: (F.col(size) > 0) & (F.col(size) < MIN_GROUP)
    usable = F.count(F.when(~F.col("base_failed"), 1))
    sizes = rows.groupBy("lang", "source").agg(usable.alias("_own"))
    by_lang = (
        sizes.groupBy("lang")
        .agg(F.sum("_own").alias("_all"), F.count_if(small("_own")).alias("_small"))
        .withColumnRenamed("lang", "_lang")
    )
    small_langs = by_lang.agg(F.count_if(small("_all")).alias("_small_langs"))
    # Null fields are left out of the JSON text, so the kind of group is part of its name.
    own = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    wider = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    is_own, is_wider = F.col("_own") >= MIN_GROUP, F.col("_all") >= MIN_GROUP
    feeds = F.array(
        F.when(is_own, own), F.when(is_wider & (F.col("_small") > 0), wider), F.when(F.col("_small_langs") > 0, F.lit("all"))
    )
    named = (
        sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
        .crossJoin(F.broadcast(small_langs))
        .select(
            F.col("lang").alias("_l"),
            F.col("source").alias("_s"),
            F.when(is_own, own).when(is_wider, wider).otherwise("all").alias("_group"),
            F.array_compact(feeds).alias("_feeds"),
        )
    )
    matched = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    return rows.join(named, matched).drop("_l", "_s")


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Per group the medians, with the floors as standard deviations."""
    medians = [F.percentile_approx(name, 0.5, F.lit(1000)).alias(f"m_{name}") for name in _NAMES]
    products = [F.lit(STATISTICS[a][1] ** 2 if a == b else 0.0).alias(f"c_{a}_{b}") for a, b in _PAIRS]
    return rows.groupBy("_group").agg(*medians).select("*", *products)


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group mean and covariance; the floors are added as variance of their own."""
    means = [F.avg(name).alias(f"m_{name}") for name in _NAMES]
    products = [
        (F.covar_pop(a, b) + F.lit(STATISTICS[a][1] ** 2 if a == b else 0.0)).alias(f"c_{a}_{b}") for a, b in _PAIRS
    ]
    return rows.groupBy("_group").agg(*means, *products)


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``distance``: squared Mahalanobis distance, by a Cholesky factor of the covariance."""
    factor = estimate
    for i, a in enumerate(_NAMES):
        for j, b in enumerate(_NAMES[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in _NAMES[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            factor = factor.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    joined = rows.join(factor, "_group", "left")
    for i, a in enumerate(_NAMES):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in _NAMES[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    squares = sum((F.col(f"z_{name}") ** 2 for name in _NAMES), F.lit(0.0))
    return joined.select(*[F.col(name) for name in rows.columns], squares.alias("distance"))


def _closest(rows: DataFrame) -> DataFrame:
    """The ``CORE`` closest rows of each group, to the next step of a histogram of distances."""
    bin_of = F.floor(F.log(F.col("distance") + 1e-6) * _BINS_PER_UNIT)
    binned = rows.withColumn("_bin", bin_of)
    counts = binned.groupBy("_group", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    limits = (
        counts.select("_group", "_bin", (before < CORE * F.sum("_n").over(group)).alias("_in"))
        .where("_in")
        .groupBy("_group")
        .agg(F.max("_bin").alias("_limit"))
    )
    return binned.join(limits, "_group").where(F.col("_bin") <= F.col("_limit")).drop("_bin", "_limit")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document and whether the rules keep it.

    A document fails the plain rules with fewer than 50 words or with over half
    of its words in repeated runs of three.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = with_word_statistics(docs).drop("text").withColumn("base_failed", failed)
    return reject_outliers(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
