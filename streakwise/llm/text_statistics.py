"""Per-document text statistics as column expressions.

Words are runs of characters other than space and the control characters tab
to carriage return. Everything is a function of one text, evaluated where the
text is read; a null text has no words and only zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = " \t\n\x0b\f\r"


def with_word_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (all long).

    * ``word_chars``: characters within words;
    * ``n_symbols``: characters out of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    * ``n_repeat_words``: words within a run of three words that the text holds
      twice or more, the first time included.

    Runs of three are found by sorting: each run becomes one number, its hash
    in the upper part and its place in the lower. Equal runs then lie side by
    side; neighbours close enough to share a hash are compared word by word.
    Each intermediate array is a column of its own, so it is computed once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANK)) != "")
    words, runs, packed, places = (F.col(name) for name in ("_words", "_runs", "_packed", "_places"))
    return (
        docs.withColumns(
            {
                "word_chars": (F.length(text) - F.regexp_count(text, F.lit("[ \t-\r]"))).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "_lines": lines,
                "_words": F.split(F.btrim(text, F.lit(_BLANK)), "[ \t-\r]+"),
            }
        )
        .withColumns(
            {
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_words": F.when(F.col("word_chars") > 0, F.size(words)).otherwise(0).cast("long"),
                "_runs": F.greatest(F.size(words) - 2, F.lit(0)).cast("long"),
                # With b bits in the number of words, hash >> (b + 1) times that number fits a long.
                "_bits": F.length(F.bin(F.size(words).cast("long"))) + 1,
            }
        )
        .withColumn("_packed", F.sort_array(F.transform(F.slice(words, 1, runs.cast("int")), _pack(words, runs))))
        .withColumn("_places", F.sort_array(F.transform(F.filter(packed, _repeated(words, runs, packed)), lambda one: F.pmod(one, runs))))
        .withColumn(
            "n_repeat_words",
            F.aggregate(
                F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, own: total + own,
            ),
        )
        .drop("_lines", "_words", "_runs", "_bits", "_packed", "_places")
    )


def _pack(words: Column, runs: Column):
    """Hash and place of the run that starts at a word, as one number."""
    bits = F.col("_bits")
    return lambda word, at: (
        F.call_function("shiftright", F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)), bits) * runs + at
    )


def _repeated(words: Column, runs: Column, packed: Column):
    """Whether a packed run equals one of its neighbours."""

    def same(one: Column, other: Column) -> Column:
        equal = F.abs(other - one) < runs
        for shift in range(3):
            a, b = (F.get(words, (F.pmod(run, runs) + shift).cast("int")) for run in (one, other))
            equal = equal & (a == b)
        return F.coalesce(equal, F.lit(False))

    return lambda one, at: same(one, F.get(packed, at + 1)) | same(one, F.get(packed, at - 1))
