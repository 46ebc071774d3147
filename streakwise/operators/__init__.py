"""DataFrame -> DataFrame operators: sessionize, rank and profile."""

from streakwise.operators.ranking import best_per_key, global_row_number, top_k
from streakwise.operators.sessions import Measure, minutes, sessionize

__all__ = ["Measure", "best_per_key", "global_row_number", "minutes", "sessionize", "top_k"]
