"""Parameters of a model build.

One frozen dataclass replaces a long list of positional job arguments.  Every
default here is the default of a build; callers override fields with
``dataclasses.replace`` or keyword arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five dataset roles a build measures every model on, in report order.
DATASETS = ("train", "valid", "test", "oot1", "oot2")

# The three metrics a build logs per model and dataset, in report order.
METRICS = ("roc", "accuracy", "ks")

# Classifiers a build can train.  The first two are on by default.
MODEL_TYPES = (
    "logistic",
    "random_forest",
    "gradient_boosting",
    "decision_tree",
    "neural_network",
    "dense_network",
)


@dataclass(frozen=True)
class BuildConfig:
    """Settings of one model build.

    Column rules (``include_*``/``exclude_*``) are matched against lower-cased
    column names.  Blank entries are ignored.  When ``variable_list`` is
    given it replaces the include and exclude rules.
    """

    target: str = "target"
    key_col: str = "obs_id"
    id_cols: tuple[str, ...] = ("obs_id", "account_id", "household_key")
    add_cols: tuple[str, ...] = ()
    include_names: tuple[str, ...] = ()
    include_prefixes: tuple[str, ...] = ()
    include_suffixes: tuple[str, ...] = ()
    exclude_names: tuple[str, ...] = ()
    exclude_prefixes: tuple[str, ...] = ()
    exclude_suffixes: tuple[str, ...] = ()
    variable_list: tuple[str, ...] | None = None
    missing_limit: float = 0.75
    fill_value: float = 0.0
    train_fraction: float = 0.4
    valid_fraction: float = 0.3
    seed: int = 12345
    top_k: int = 30
    width_limit: int = 300
    models: tuple[str, ...] = ("logistic", "random_forest")
    metric: str = "ks"
    baseline: str = "train"
    # Where encoders and missing rates are learned: "train" rows only, or
    # every labelled development row ("dev").
    fit_on: str = "train"
    # Bin cap for category columns in the importance forest.
    max_bins_cap: int = 256
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, got {self.metric!r}")
        if self.baseline not in DATASETS:
            raise ValueError(f"baseline must be one of {DATASETS}, got {self.baseline!r}")
        unknown = [m for m in self.models if m not in MODEL_TYPES]
        if unknown:
            raise ValueError(f"unknown model types {unknown}; choose from {MODEL_TYPES}")
        if not self.models:
            raise ValueError("at least one model type is needed")
        if not (0 < self.train_fraction and 0 <= self.valid_fraction
                and self.train_fraction + self.valid_fraction < 1):
            raise ValueError("train and valid fractions must be positive and sum below 1")
        if self.fit_on not in ("train", "dev"):
            raise ValueError("fit_on must be 'train' or 'dev'")

    @property
    def tolerance(self) -> float:
        """Stability tolerance: 3 points of KS, or 0.03 of AUC or accuracy."""
        return 3.0 if self.metric == "ks" else 0.03

    def describe(self) -> str:
        """Stable text of the settings that change results, for cache keys."""
        parts = []
        for name in sorted(self.__dataclass_fields__):
            if name == "extra":
                continue
            parts.append(f"{name}={getattr(self, name)!r}")
        return ";".join(parts)
