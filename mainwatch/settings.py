"""Parameters that a water utility can configure, and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_UTM_ZONE = 10
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Period:
    """Inclusive range of calendar years covered by the analysis."""

    first: int = 2016
    last: int = 2026

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period {self.first}-{self.last} ends before it starts"
            )

    def contains(self, year_col: str) -> Column:
        return F.col(year_col).between(self.first, self.last)


@dataclass(frozen=True)
class MatchRules:
    """Search radius, study period and UTM zone used to match leaks to pipes."""

    radius_m: float = 25.0
    period: Period = Period()
    utm_zone: int = DEFAULT_UTM_ZONE

    def __post_init__(self) -> None:
        if not self.radius_m > 0:
            raise ValueError(f"The match radius must be positive, not {self.radius_m}")
        if not 1 <= self.utm_zone <= 60:
            raise ValueError(f"UTM zones run from 1 to 60, not {self.utm_zone}")


@dataclass(frozen=True)
class GeometryTolerances:
    """Maximum distances between a redrawn pipe's vertices and its previous geometry.

    ``same_attributes_m`` applies when the pipe's attributes are unchanged, and ``any_attributes_m`` otherwise.
    """

    any_attributes_m: float = 2.0
    same_attributes_m: float = 5.0

    def __post_init__(self) -> None:
        if not 0 <= self.any_attributes_m <= self.same_attributes_m:
            raise ValueError(
                f"The tolerances must not be negative, nor the second below the first: {self}"
            )


@dataclass(frozen=True)
class Zooms:
    """Inclusive range of web map zoom levels."""

    coarsest: int = 10
    deepest: int = 15

    def __post_init__(self) -> None:
        if not 0 <= self.coarsest <= self.deepest <= 24:
            raise ValueError(f"Zooms must rise, from 0 to 24 at most: {self}")


@dataclass(frozen=True)
class SplitYears:
    """Years used for training, validation, testing and scoring.

    The split is chronological rather than random, to avoid leaking a pipe's future data into training.
    """

    train: Period = Period(2016, 2022)
    validation: int = 2023
    test: int = 2024
    score: int = 2025

    def __post_init__(self) -> None:
        if not self.train.last < self.validation < self.test < self.score:
            raise ValueError(
                f"Training, validation, test and scoring years must follow one another: {self}"
            )


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. Rows and columns are subsampled per tree.

    ``min_child_weight`` is the minimum sum of Hessians in a leaf.

    Each tree is one boosting iteration: its final splits and leaf values account for all earlier trees. With
    ``overlap_trees``, training is pipelined: each pass over the data starts a new tree and adds a level to every tree
    in progress, so a split n levels above the last is chosen from gradients that are n trees stale. Otherwise, trees
    are built sequentially, which takes ``depth`` times as many passes.
    """

    iterations: int = 700
    learning_rate: float = 0.05
    depth: int = 6
    l2_leaf_reg: float = 3
    min_data_in_leaf: int = 1
    min_child_weight: float = 0.0
    row_sample: float = 0.8
    column_sample: float = 1.0
    max_bins: int = 32
    seed: int = DEFAULT_SEED
    overlap_trees: bool = True

    def __post_init__(self) -> None:
        range_checks = {
            "iterations": self.iterations >= 1,
            "learning_rate": self.learning_rate > 0,
            "depth": 1 <= self.depth <= 12,
            "l2_leaf_reg": self.l2_leaf_reg >= 0,
            "row_sample": 0 < self.row_sample <= 1,
            "column_sample": 0 < self.column_sample <= 1,
            "max_bins": 4 <= self.max_bins <= 254,
        }
        if invalid_params := [
            name for name, is_valid in range_checks.items() if not is_valid
        ]:
            raise ValueError(f"{', '.join(invalid_params)} out of range in {self}")
