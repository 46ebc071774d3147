"""Gap-based sessionization of keyed events on batch DataFrames.

A session (an unbroken streak) is a maximal run of one key's events, ordered by
event time, in which each event follows the previous one by at most ``gap``.
Its bounds are the first event and the last event plus the gap, so a lone
event lasts exactly one gap, and a gap of exactly ``gap`` continues the run.

The plan is built for skewed keys (one key may hold a large share of all rows):

1. **Slots.** Events of one key that fall into the same gap-wide time slot
   ``floor(t / gap)`` are less than one gap apart, so they always belong to the
   same session. Grouping by ``(key, slot)`` is a plain aggregation: Spark
   combines it map-side before the shuffle, and the shuffle spreads a hot
   key's slots over all reducers.
2. **Merge.** Per key, slots ordered by their first event start a new session
   when they begin more than one gap after the previous slot's last event.
   A key has at most ``time span / gap`` non-empty slots, however many rows it
   has, so this per-key window stays small; the final aggregation reuses its
   partitioning and adds no shuffle.

Measures must be decomposable (count, sum, avg, min, max), which is what a
session job reports; each is computed partially per slot and combined.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions.times import epoch_millis, millis_to_timestamp

MILLIS_PER_MINUTE = 60_000

# What one task merges while it holds the sessions of several gaps.
ROWS_PER_TASK = 200_000

KINDS = ("count", "rows", "sum", "avg", "min", "max")


@dataclass(frozen=True)
class Measure:
    """One output measure of a session.

    ``kind`` is one of ``count`` (non-null values of ``expr``), ``rows`` (all
    rows), ``sum``, ``avg``, ``min`` and ``max``. ``cast`` optionally narrows
    the final value (for example ``"int"`` for a sum of ints, which Spark
    widens); a value outside the narrower type fails with a message that names
    the measure, as null would read as "nothing recorded".
    """

    name: str
    kind: str
    expr: Column | str | None = None
    cast: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown measure kind {self.kind!r}; expected one of {KINDS}")
        if self.kind != "rows" and self.expr is None:
            raise ValueError(f"measure {self.name!r} of kind {self.kind!r} needs an expression")

    def input_column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def narrowed(value: Column, m: Measure) -> Column:
    """``value`` as the measure's type; an error if it does not fit."""
    fitting = value.try_cast(m.cast)
    message = F.lit(f"{m.name} does not fit the type {m.cast}")
    return F.when(value.isNotNull() & fitting.isNull(), F.raise_error(message)).otherwise(fitting)


def aggregate(m: Measure) -> Column:
    """The measure as a single aggregate expression (for one-pass aggregations)."""
    if m.kind == "rows":
        out = F.count(F.lit(1))
    else:
        fn = {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}[m.kind]
        out = fn(m.input_column())
    return (narrowed(out, m) if m.cast else out).alias(m.name)


def minutes(value: float) -> int:
    """A gap or delay in minutes, as milliseconds."""
    return int(round(value * MILLIS_PER_MINUTE))


def _partials(measures: Sequence[Measure]) -> tuple[list[Column], list[Column]]:
    """Per-slot partial aggregates, and the session-level combinations."""
    partial, final = [], []
    for i, m in enumerate(measures):
        p = f"_m{i}"
        if m.kind == "rows":
            partial.append(F.count(F.lit(1)).alias(p))
            out = F.sum(p)
        elif m.kind == "count":
            partial.append(F.count(F.col(f"_in{i}")).alias(p))
            out = F.sum(p)
        elif m.kind == "sum":
            partial.append(F.sum(F.col(f"_in{i}")).alias(p))
            out = F.sum(p)
        elif m.kind == "avg":
            partial.append(F.sum(F.col(f"_in{i}")).alias(p + "s"))
            partial.append(F.count(F.col(f"_in{i}")).alias(p + "c"))
            out = F.try_divide(F.sum(p + "s"), F.sum(p + "c"))
        elif m.kind == "min":
            partial.append(F.min(F.col(f"_in{i}")).alias(p))
            out = F.min(p)
        else:
            partial.append(F.max(F.col(f"_in{i}")).alias(p))
            out = F.max(p)
        if m.cast:
            out = narrowed(out, m)
        final.append(out.alias(m.name))
    return partial, final


def _slot(millis: Column, gap_ms: int) -> Column:
    return F.floor(millis / F.lit(gap_ms))


def _numbered(slots: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Slots (``_first`` and ``_last`` event of each) with the number of their session within the key."""
    by_key = Window.partitionBy(*keys).orderBy("_first")
    prev_last = F.lag("_last").over(by_key)
    opens = F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > F.lit(gap_ms)), 1).otherwise(0)
    return slots.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    measures: Sequence[Measure],
    *,
    key_names: Sequence[str] | None = None,
    whole_minutes: bool = False,
) -> DataFrame:
    """Group ``df`` into gap-separated sessions per key.

    ``time_col`` must be a TIMESTAMP (millisecond precision is kept); rows
    with a null time are ignored. Null keys form their own key value.
    Returns one row per session: the keys (renamed to ``key_names`` if
    given), ``session_start``, ``session_end``, ``session_duration_minutes``
    and the measures in order. With ``whole_minutes`` the duration is rounded
    down to whole minutes (still a double).
    """
    if gap_ms <= 0:
        raise ValueError("gap must be positive")
    keys = list(keys)
    key_names = list(key_names) if key_names else keys
    if len(key_names) != len(keys):
        raise ValueError("key_names must match keys")

    inputs = [m.input_column().alias(f"_in{i}") for i, m in enumerate(measures) if m.kind != "rows"]
    events = df.where(F.col(time_col).isNotNull()).select(
        *[F.col(k) for k in keys], epoch_millis(time_col).alias("_t"), *inputs
    )

    partial, final = _partials(measures)
    slots = events.groupBy(*keys, _slot(F.col("_t"), gap_ms).alias("_slot")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), *partial
    )

    numbered = _numbered(slots, keys, gap_ms)
    sessions = numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end_event"), *final
    )
    span_ms = F.col("_end_event") + F.lit(gap_ms) - F.col("_start")
    duration = (
        F.floor(span_ms / F.lit(MILLIS_PER_MINUTE)).cast("double")
        if whole_minutes
        else span_ms / F.lit(float(MILLIS_PER_MINUTE))
    )
    return sessions.select(
        *[F.col(k).alias(n) for k, n in zip(keys, key_names)],
        millis_to_timestamp("_start").alias("session_start"),
        millis_to_timestamp(F.col("_end_event") + F.lit(gap_ms)).alias("session_end"),
        duration.alias("session_duration_minutes"),
        *[F.col(m.name) for m in measures],
    )


def label_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int) -> DataFrame:
    """Every row of ``df`` plus ``session_start`` and ``session_end``, the bounds of the session it belongs to.

    The sessions are those of ``sessionize``. Rows with a null time stay, with
    null bounds. All events of a slot share a session, so rows find theirs by
    (key, slot) with an ordinary equality join instead of a join on intervals,
    and a hot key's rows are spread over its slots. The join is the last step,
    so adaptive execution can split a slot that holds very many rows.
    """
    if gap_ms <= 0:
        raise ValueError("gap must be positive")
    names = {k: f"_key{i}" for i, k in enumerate(keys)}
    millis = epoch_millis(time_col)
    events = df.where(F.col(time_col).isNotNull()).select(*[F.col(k).alias(n) for k, n in names.items()], millis.alias("_t"))
    slots = events.groupBy(*names.values(), _slot(F.col("_t"), gap_ms).alias("_slot")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    session = Window.partitionBy(*names.values(), "_session")
    bounds = _numbered(slots, list(names.values()), gap_ms).select(
        *names.values(),
        "_slot",
        millis_to_timestamp(F.min("_first").over(session)).alias("session_start"),
        millis_to_timestamp(F.max("_last").over(session) + F.lit(gap_ms)).alias("session_end"),
    )
    same = _slot(millis, gap_ms) == F.col("_slot")
    for key, name in names.items():
        same = same & df[key].eqNullSafe(F.col(name))
    return df.join(bounds, same, "left").select(*[df[c] for c in df.columns], "session_start", "session_end")


def sessionize_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, gaps_ms: Sequence[int], measures: Sequence[Measure]
) -> DataFrame:
    """The sessions of each of several gaps, from one pass over ``df``.

    Slots as wide as the smallest gap lie within one session for every gap, so
    rows are aggregated once; only the slots are numbered and merged once for
    each gap. A task holds the sessions of all gaps, so the number of tasks grows
    with that of the rows, which are counted first. Columns: ``gap_ms``, the
    keys, ``session_start``, ``session_end`` and the measures.
    """
    if not gaps_ms or min(gaps_ms) <= 0:
        raise ValueError("gaps must be positive")
    inputs = [m.input_column().alias(f"_in{i}") for i, m in enumerate(measures) if m.kind != "rows"]
    partial, final = _partials(measures)
    slots = (
        df.where(F.col(time_col).isNotNull())
        .select(*keys, epoch_millis(time_col).alias("_t"), *inputs)
        .groupBy(*keys, _slot(F.col("_t"), min(gaps_ms)).alias("_slot"))
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), *partial)
        .repartition(df.count() // ROWS_PER_TASK + 1, *keys)
    )
    by_key = Window.partitionBy(*keys).orderBy("_first")
    pause = F.col("_first") - F.lag("_last").over(by_key)
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = slots.withColumn("_pause", pause).withColumns(
        {f"_session{gap}": F.count_if(F.coalesce(F.col("_pause") > gap, F.lit(True))).over(so_far) for gap in gaps_ms}
    )
    each = F.array(*[F.struct(F.lit(gap).cast("long").alias("gap_ms"), F.col(f"_session{gap}").alias("_session")) for gap in gaps_ms])
    sessions = numbered.select("*", F.inline(each)).groupBy("gap_ms", *keys, "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end_event"), *final
    )
    return sessions.select(
        "gap_ms",
        *keys,
        millis_to_timestamp("_start").alias("session_start"),
        millis_to_timestamp(F.col("_end_event") + F.col("gap_ms")).alias("session_end"),
        *[m.name for m in measures],
    )
