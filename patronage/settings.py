"""Settings of a run. Whatever is not given keeps its default."""

from collections.abc import Mapping
from dataclasses import dataclass, fields

from patronage.errors import InvalidSettingsError
from patronage.vocabulary import DEFAULT_SEED, FEATURES

MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class RunSettings:
    """Validated settings for selection, training and tiering.

    Attributes:
        test_size: Share of the customers held out from training.
        random_state: Seed of every random choice.
        n_features: Number of features that selection keeps.
        n_estimators: Number of boosted trees in the value model.
        max_depth: Depth of each boosted tree.
        learning_rate: Share of the remaining error that each boosted tree corrects.
        high_percentile: Quantile of the scores at which the high tier starts.
        low_percentile: Quantile of the scores at which the medium tier starts.
        trial_trees: Size of the ensembles that only serve to eliminate features and compare models.
        subsample: Share of the training rows that each boosted tree sees.
        feature_share: Share of the features that each split of a boosted tree chooses from.
        min_leaf_size: Fewest training rows in a leaf of a boosted tree.
        max_bins: Number of ranges into which boosting cuts each feature.
        training_tasks: Tasks per step of tree training; 0 derives them from the number of rows.
    """

    test_size: float = 0.2
    random_state: int = DEFAULT_SEED
    n_features: int = 5
    n_estimators: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    high_percentile: float = 0.8
    low_percentile: float = 0.3
    trial_trees: int = 100
    subsample: float = 1.0
    feature_share: float = 1.0
    min_leaf_size: int = 1
    max_bins: int = 32
    training_tasks: int = 0

    def __post_init__(self):
        rules = {
            "0 < test_size < 1": 0 < self.test_size < 1,
            f"1 <= n_features <= {len(FEATURES)}": 1
            <= self.n_features
            <= len(FEATURES),
            "n_estimators >= 1": self.n_estimators >= 1,
            f"1 <= max_depth <= {MAX_TREE_DEPTH}": 1
            <= self.max_depth
            <= MAX_TREE_DEPTH,
            "0 < learning_rate <= 1": 0 < self.learning_rate <= 1,
            "0 <= low_percentile <= high_percentile <= 1": (
                0 <= self.low_percentile <= self.high_percentile <= 1
            ),
            "trial_trees >= 1": self.trial_trees >= 1,
            "0 < subsample <= 1": 0 < self.subsample <= 1,
            "0 < feature_share <= 1": 0 < self.feature_share <= 1,
            "min_leaf_size >= 1": self.min_leaf_size >= 1,
            "max_bins >= 2": self.max_bins >= 2,
            "training_tasks >= 0": self.training_tasks >= 0,
        }
        broken = [rule for rule, holds in rules.items() if not holds]
        if broken:
            raise InvalidSettingsError(f"Settings must satisfy {'; '.join(broken)}")

    @classmethod
    def from_overrides(
        cls, overrides: Mapping[str, float | int | None]
    ) -> "RunSettings":
        """Settings from typed-in values, where None stands for the default."""
        unknown = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown:
            raise InvalidSettingsError(f"Unknown settings: {', '.join(unknown)}")
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )


DEFAULTS = RunSettings()
