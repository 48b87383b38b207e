"""Immutable settings shared by the operators and jobs."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Periods:
    """The two election years being compared. Elections are assumed to be evenly spaced."""

    prev: int = 2016
    cur: int = 2021

    def __post_init__(self) -> None:
        if self.prev >= self.cur:
            raise ValueError(f"prev ({self.prev}) must lie before cur ({self.cur})")

    @property
    def gap(self) -> int:
        return self.cur - self.prev

    @property
    def next(self) -> int:
        return self.cur + self.gap

    def shifted(self, offset: int) -> "Periods":
        """Return both years shifted forward by ``offset`` elections, or backward if negative."""
        return Periods(self.prev + offset * self.gap, self.cur + offset * self.gap)


@dataclass(frozen=True)
class GrowthRates:
    """Fallback growth factors for values with no usable trend."""

    turnout: float = 1.02
    zero_base: float = 1.1
    newcomer: float = 1.05


@dataclass(frozen=True)
class FeatureOptions:
    """Feature engineering options. Training and scoring should use the same values.

    Attributes:
        major_party_seats: minimum number of seats for a party to count as major.
        strength_scope: whether party strength is computed globally or per constituency.
        unopposed_margin: whether an unopposed winner's margin is its vote count or zero.
    """

    major_party_seats: int = 5
    strength_scope: Literal["global", "contest"] = "global"
    unopposed_margin: Literal["votes", "zero"] = "votes"

    def __post_init__(self) -> None:
        if self.strength_scope not in ("global", "contest"):
            raise ValueError(f"unknown strength_scope {self.strength_scope!r}")
        if self.unopposed_margin not in ("votes", "zero"):
            raise ValueError(f"unknown unopposed_margin {self.unopposed_margin!r}")


@dataclass(frozen=True)
class SplitSettings:
    """Size and seed of the stratified test set."""

    test_percent: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.test_percent <= 50:
            raise ValueError("test_percent must lie between 0 and 50")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Attributes:
        min_leaf_rows: minimum rows per leaf; a node needs twice as many to be split.
        min_leaf_fraction: minimum fraction of the total weight per leaf; further limits tree size.
        bootstrap_fraction: size of each tree's bootstrap sample relative to the training set.
        max_bins: candidate thresholds per feature. More are slower and somewhat more accurate.
        max_training_rows: maximum training rows per sub-forest. Above this limit, the largest
            classes are downsampled, with a different seeded sample for each sub-forest. This bounds
            model size and training time; all rows are still scored.
        max_classes: maximum number of distinct winners. Every tree node stores a count per class,
            so training fails fast above this limit instead of running out of memory.
        trees_per_grove: trees in each MLlib sub-forest (grove). Sub-forests are fitted concurrently.
        rows_per_partition: training rows per task. Like ``trees_per_grove``, it affects random
            sampling, so it is saved with the model rather than determined by the cluster.
    """

    trees: int = 200
    max_depth: int = 20
    min_leaf_rows: int = 5
    min_leaf_fraction: float = 0.0
    bootstrap_fraction: float = 1.0
    max_bins: int = 32
    max_training_rows: int = 100_000
    max_classes: int = 10_000
    trees_per_grove: int = 25
    rows_per_partition: int = 40_000
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("trees, max_depth and min_leaf_rows must be positive")
        if (
            min(self.max_training_rows, self.trees_per_grove, self.rows_per_partition)
            < 1
        ):
            raise ValueError(
                "the numbers of rows and of trees per grove must be positive"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """The complete training configuration, saved with the model."""

    periods: Periods = Periods()
    features: FeatureOptions = FeatureOptions()
    split: SplitSettings = SplitSettings()
    forest: ForestSettings = ForestSettings()

    @classmethod
    def from_dict(cls, config: dict) -> "TrainingSettings":
        """Deserialize settings from the output of ``dataclasses.asdict``."""
        return cls(
            Periods(**config["periods"]),
            FeatureOptions(**config["features"]),
            SplitSettings(**config["split"]),
            ForestSettings(**config["forest"]),
        )
