"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _Segment(NamedTuple):
    start: int
    end: int
    low: float  # Cumulative score before the segment
    high: float  # Cumulative score after the segment
    lower: int  # Index of the nearest preceding segment with a smaller `low`, or -1


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], drift: float
) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) for each maximal-scoring segment.

    ``positive_scores`` holds (position, score) pairs sorted by position; every other position
    scores ``-drift``. Runs in time linear in the number of pairs (Ruzzo and Tompa, 1999).
    """
    segments: list[_Segment] = []
    positive_sum = 0.0
    for i, (position, score) in enumerate(positive_scores):
        start = position
        low = positive_sum - drift * (position - i)
        high, lower_idx = low + score, len(segments) - 1
        positive_sum += score
        while True:
            while lower_idx >= 0 and segments[lower_idx].low >= low:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].high >= high:
                break
            previous = segments[lower_idx]
            del segments[lower_idx:]
            start = previous.start
            low = previous.low
            lower_idx = previous.lower
        segments.append(_Segment(start, position + 1, low, high, lower_idx))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in segments
    ]


class ExtremeValueDistribution(NamedTuple):
    """Karlin-Altschul null distribution of segment scores.

    In n tokens, the number of segments that score at least s by chance is Poisson with mean
    ``rate * n * exp(-decay * (s - floor))``, so the maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float
    floor: float

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return ``-log(E)``, where E is the expected number of higher-scoring segments."""
        return self.decay * (score - self.floor) - F.log(self.rate * n_tokens)

    def evidence(self, scores: Column, n_tokens: Column) -> Column:
        """Sum ``log(1 + 1 / E)`` over segments, giving a sum statistic with no hard cutoff."""

        def add_segment(acc: Column, score: Column) -> Column:
            neg_log_e = self.surprise(score, n_tokens)
            return (
                acc
                + F.greatest(neg_log_e, F.lit(0.0))
                + F.log1p(F.exp(-F.abs(neg_log_e)))
            )

        return F.aggregate(scores, F.lit(0.0), add_segment)
