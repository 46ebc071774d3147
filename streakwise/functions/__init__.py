"""Column expressions shared by the jobs; all are built-in Spark functions."""

from streakwise.functions.numbers import nan_to_null, text_to_double, text_to_int
from streakwise.functions.times import (
    epoch_millis,
    millis_to_timestamp,
    text_to_millis_timestamp,
    to_millis_timestamp,
)

__all__ = [
    "epoch_millis",
    "millis_to_timestamp",
    "nan_to_null",
    "text_to_double",
    "text_to_int",
    "text_to_millis_timestamp",
    "to_millis_timestamp",
]
