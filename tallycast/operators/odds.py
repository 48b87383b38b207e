"""Compute each party's seat distribution from per-constituency class probabilities.

A party's seat count is a sum of independent Bernoulli trials, one per constituency (a Poisson
binomial distribution). Its characteristic function is a product over constituencies, so Spark can
compute its logarithm as an ordinary sum. A few dozen frequencies give the distribution to about six
decimal places for any number of seats, without simulation or a normal approximation.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count_if,
    explode,
    get,
    hypot,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
)

from tallycast.core.frames import create_local_df
from tallycast.core.workspace import materialize
from tallycast.functions.ordering import CONFIDENCE_ORDER, order_key

_N_FREQUENCIES = 32
_ODDS_SCHEMA = """
    party string, seats_called bigint, expected_seats double, seats_stddev double,
    seats_low bigint, seats_high bigint, majority_chance double
"""


def seat_odds(
    scored_df: DataFrame, classes: list[str], tail_prob: float = 0.05
) -> DataFrame:
    """Compute each class's called seats, expected seats, spread and majority probability.

    Each constituency uses the ``probabilities`` of its most confident row. The seat count falls
    below ``seats_low``, or above ``seats_high``, with a probability of at most ``tail_prob`` each.
    """
    top_row = min_by(
        struct("predicted_code", "probabilities"), order_key(CONFIDENCE_ORDER)
    )
    predictions_df = materialize(
        scored_df.groupBy("constituency").agg(top_row.alias("call")).select("call.*")
    )
    probs_df = predictions_df.select(
        "predicted_code", posexplode("probabilities").alias("code", "chance")
    )
    prob = col("chance")
    moments_df = probs_df.groupBy("code").agg(
        count_if(col("code") == col("predicted_code")),
        _deterministic_sum(prob),
        sqrt(_deterministic_sum(prob * (1 - prob))),
    )
    class_stats = dict.fromkeys(range(len(classes)), (0, 0.0, 0.0))
    class_stats |= {row.code: row[1:] for row in moments_df.collect()}
    half_widths = [math.ceil(6 * stddev) + 16 for _, _, stddev in class_stats.values()]
    cf_values = _characteristic_values(
        probs_df, [2 * half_width + 1 for half_width in half_widths]
    )

    half_seats = predictions_df.count() // 2
    records = []
    for code, (seats_called, mean, stddev) in class_stats.items():
        distribution = _SeatDistribution(mean, half_widths[code], cf_values[code])
        records.append(
            {
                "party": classes[code],
                "seats_called": seats_called,
                "expected_seats": mean,
                "seats_stddev": stddev,
                "seats_low": distribution.quantile(tail_prob),
                "seats_high": distribution.quantile(1 - tail_prob),
                "majority_chance": round(1 - distribution.at_most(half_seats), 6),
            }
        )
    return create_local_df(scored_df.sparkSession, records, _ODDS_SCHEMA)


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, which unlike floating point does not depend on row order.

    Values are rounded to units of 2**-52. High and low bits are summed separately to avoid overflow.
    """
    fixed_point = rint(value * 2.0**52).cast("bigint")
    high = F.sum(shiftright(fixed_point, 28))
    low = F.sum(fixed_point.bitwiseAND(2**28 - 1))
    return high * 2.0**-24 + low * 2.0**-52


def _characteristic_values(probs_df: DataFrame, support_sizes: list[int]) -> np.ndarray:
    """Evaluate the characteristic function of the mean-centered seats per class and frequency."""
    prob = col("chance")
    harmonic = col("harmonic")
    angle = 2 * math.pi * harmonic / get(lit(support_sizes), "code")
    real = 1 - prob + prob * cos(angle)
    imaginary = prob * sin(angle)
    harmonics = explode(sequence(lit(1), lit(_N_FREQUENCIES))).alias("harmonic")
    log_cf_df = (
        probs_df.filter(prob > 0)
        .select("code", "chance", harmonics)
        .groupBy("code", "harmonic")
        .agg(
            _deterministic_sum(log(hypot(real, imaginary))),
            _deterministic_sum(atan2(imaginary, real) - angle * prob),
        )
    )
    cf_values = np.ones((len(support_sizes), _N_FREQUENCIES), complex)
    for code, harmonic_number, log_magnitude, phase in log_cf_df.collect():
        cf_values[code, harmonic_number - 1] = np.exp(complex(log_magnitude, phase))
    return cf_values


@dataclass(frozen=True)
class _SeatDistribution:
    """A seat count distribution whose support lies within ``reach`` seats of its mean."""

    mean: float
    reach: int
    waves: np.ndarray

    def possible(self) -> range:
        return range(round(self.mean) - self.reach, round(self.mean) + self.reach + 1)

    def at_most(self, seats: int) -> float:
        """Return the CDF at ``seats`` by summing the inverse Fourier transform in closed form."""
        support = self.possible()
        n_terms = min(max(seats - support.start + 1, 0), len(support))
        angles = (
            2 * np.pi * np.arange(1, min(self.reach, _N_FREQUENCIES) + 1) / len(support)
        )
        midpoint = support.start + (n_terms - 1) / 2 - self.mean
        kernel = (
            np.exp(-1j * angles * midpoint)
            * np.sin(angles * n_terms / 2)
            / np.sin(angles / 2)
        )
        total = n_terms + 2 * (self.waves[: len(angles)] @ kernel).real
        return float(np.clip(total / len(support), 0, 1))

    def quantile(self, level: float) -> int:
        return self.possible()[bisect_left(self.possible(), level, key=self.at_most)]
