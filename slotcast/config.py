"""Configuration for the feature and training jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from slotcast.schemas import FEATURES

DEFAULT_FOLDS = 4


def fold_numbers(num_folds: int = DEFAULT_FOLDS) -> range:
    """Return the fold numbers from 1 through ``num_folds``."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    return range(1, num_folds + 1)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building features from estimates.

    Attributes:
        point_in_time: Count each flight using its estimate as of the cycle's anchor. Otherwise use
            its latest input-hour message, even if it was issued after the bucket it predicts.
        within_cycle: Take neighbouring bucket counts from the same cycle only. Otherwise they may
            come from adjacent cycles in the same split.
        fallback_on_blank: Also fall back to the tfm estimate if the latest tbfm estimate is blank.
        max_gap_days: Longest gap to zero-fill. Longer gaps fail the job, so an outlier timestamp
            cannot extend a series over centuries. ``None`` fills every gap.
    """

    point_in_time: bool = False
    within_cycle: bool = False
    fallback_on_blank: bool = False
    max_gap_days: int | None = None

    def same_values_as(self, other: FeatureOptions) -> bool:
        """Return whether both yield the same features, ignoring the validation-only gap limit."""
        return replace(other, max_gap_days=self.max_gap_days) == self


DEFAULT_FEATURE_OPTIONS = FeatureOptions()

# Avoids leakage by using only data available at the cycle's anchor, as live forecasts require.
LEAK_FREE_FEATURE_OPTIONS = FeatureOptions(point_in_time=True, within_cycle=True)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression with squared error loss.

    Attributes:
        features: Feature columns available to the model.
        max_rounds: Maximum number of trees.
        learning_rate: Shrinkage factor applied to each tree's output.
        depth: Maximum tree depth.
        leaf_l2: L2 penalty on leaf values.
        patience: Stop early after this many rounds with no improvement in held-out error.
        seed: Seed for breaking ties between equally good splits.
        max_bins: Maximum number of bins per feature.
    """

    features: tuple[str, ...] = FEATURES
    max_rounds: int = 1000
    learning_rate: float = 0.05
    depth: int = 7
    leaf_l2: float = 3.0
    patience: int = 50
    seed: int = 42
    max_bins: int = 255

    def __post_init__(self) -> None:
        for name in (
            "max_rounds",
            "learning_rate",
            "depth",
            "leaf_l2",
            "patience",
            "max_bins",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")


DEFAULT_BOOSTING_CONFIG = Boosting()
