"""Exact probabilities for counts that an aggregation has already made small."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Standard deviations around the most likely count beyond which a probability is 0 in double precision.
REACH = 40


@lru_cache(maxsize=100_000)
def chance_of_as_many(drawn: int, marked_drawn: int, others: int, marked_others: int) -> float:
    """The probability that ``drawn`` of all items hold ``marked_drawn`` marked ones or more, if marks are spread at random.

    The weights of all possible counts follow from the ratio of neighbours,
    starting at the most likely one, so no large factorial is needed.
    """
    total, marked = drawn + others, marked_drawn + marked_others
    least, most = max(0, marked - others), min(drawn, marked)
    if marked_drawn <= least:
        return 1.0
    share = marked / total
    reach = int(REACH * (drawn * share * (1 - share) * others / max(1, total - 1)) ** 0.5) + 2 * REACH
    middle = min(most, max(least, (drawn + 1) * (marked + 1) // (total + 2)))
    counts = np.arange(max(least, middle - reach), min(most, middle + reach) + 1, dtype=float)
    x = counts[:-1]
    steps = np.log(marked - x) + np.log(drawn - x) - np.log(x + 1) - np.log(others - marked + x + 1)
    logs = np.append(0.0, np.cumsum(steps))
    weights = np.exp(logs - logs.max())
    return float(min(1.0, weights[counts >= marked_drawn].sum() / weights.sum()))


@F.pandas_udf(T.DoubleType())
def as_many_by_chance(drawn: pd.Series, marked_drawn: pd.Series, others: pd.Series, marked_others: pd.Series) -> pd.Series:
    """Column form of :func:`chance_of_as_many`."""
    return pd.Series([chance_of_as_many(*map(int, row)) for row in zip(drawn, marked_drawn, others, marked_others, strict=True)], dtype=float)


def resampled_interval(n: int, ahead: int, behind: int, level: float = 0.95) -> tuple[float, float]:
    """The middle ``level`` of the means of all resamples of ``n`` values, of which ``ahead`` are 1, ``behind`` -1 and the others 0.

    A resample draws n values with replacement. The distribution of its sum is
    the n-th power of one draw's characteristic function, so it is computed
    instead of sampled, in a window of ``REACH`` standard deviations.
    """
    up, down = ahead / n, behind / n
    centre = ahead - behind
    width = min(2 * n + 1, int(REACH * (n * (up + down - (up - down) ** 2)) ** 0.5) + 2 * REACH)
    least = max(-n, min(centre - width // 2, n + 1 - width))
    turn = 2 * np.pi * np.fft.fftfreq(width)
    one = (1 - up - down) + up * np.exp(1j * turn) + down * np.exp(-1j * turn)
    # the power is taken in polar form, and turned back so that the window starts at its least sum
    power = np.abs(one) ** n * np.exp(1j * (n * np.angle(one) - turn * least))
    chances = np.maximum(np.fft.fft(power).real / width, 0)
    sums = least + np.arange(width)
    tail = (1 - level) / 2
    low = sums[np.searchsorted(np.cumsum(chances), tail)]
    high = sums[width - 1 - np.searchsorted(np.cumsum(chances[::-1]), tail)]
    return float(low / n), float(high / n)


@F.pandas_udf(T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())]))
def lead_interval(n: pd.Series, ahead: pd.Series, behind: pd.Series) -> pd.DataFrame:
    """Column form of :func:`resampled_interval`."""
    return pd.DataFrame([resampled_interval(*map(int, row)) for row in zip(n, ahead, behind, strict=True)], columns=["low", "high"], dtype=float)
