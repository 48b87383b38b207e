"""Election results, standings, projections and winner forecasts on Apache Spark."""

from tallycast.config import (
    FeatureOptions,
    ForestSettings,
    GrowthRates,
    Periods,
    SplitSettings,
    TrainingSettings,
)

__all__ = [
    "FeatureOptions",
    "ForestSettings",
    "GrowthRates",
    "Periods",
    "SplitSettings",
    "TrainingSettings",
]
