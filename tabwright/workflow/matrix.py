"""A table of numeric features with ID, split and label columns, and its feature selection steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabwright.errors import SettingsError
from tabwright.operators import selection
from tabwright.operators.boruta import boruta_rank
from tabwright.operators.columns import select_columns
from tabwright.operators.impute import MedianImputer
from tabwright.operators.information import mutual_information
from tabwright.operators.lasso import cross_validated_lasso
from tabwright.operators.neighbours import ProbeSettings
from tabwright.operators.rebalance import COPY_NO, RebalanceResult, adasyn
from tabwright.operators.splitting import (
    CLASSES,
    PLAIN_FOLD,
    SPLIT,
    TRAIN,
    assign_folds,
    is_train,
)
from tabwright.session import run_concurrently
from tabwright.sources.runs import Run
from tabwright.sources.scratch import scratch_table

EXACT = "exact"
APPROXIMATE = "approximate"
UNBALANCED = "none"


@dataclass(frozen=True)
class ColumnRoles:
    """The unique integer row ID column, the binary label column, and the names of classes 0 and 1."""

    row_id: str
    label: str
    class_names: tuple[str, str] = ("negative", "positive")

    @property
    def key_columns(self) -> tuple[str, str, str]:
        return self.row_id, SPLIT, self.label

    @property
    def classes(self) -> dict[str, int]:
        return dict(zip(self.class_names, CLASSES))


@dataclass(frozen=True)
class SelectionSettings:
    """Settings for training set rebalancing and feature selection.

    ``rebalancing`` is ``exact``, ``approximate`` (suited to many continuous features) or ``none``. Of the features
    with a variance above ``variance_threshold``, the top ``max_features`` by mutual information are selected.
    """

    variance_threshold: float = selection.MIN_VARIANCE
    max_features: int = selection.TOP_FEATURES
    rebalancing: str = EXACT

    def __post_init__(self):
        if self.rebalancing not in (EXACT, APPROXIMATE, UNBALANCED):
            raise SettingsError(
                f"rebalancing is {EXACT}, {APPROXIMATE} or {UNBALANCED}, not {self.rebalancing!r}"
            )
        if not self.variance_threshold >= 0 or self.max_features < 1:
            raise SettingsError(
                f"the threshold must not be negative, and one feature must be kept; got {self}"
            )

    @classmethod
    def taken_from(cls, options: dict) -> SelectionSettings:
        """Build settings from a job's ``options``, removing the consumed keys from the dict."""
        return cls(
            **{
                field.name: options.pop(field.name)
                for field in fields(cls)
                if field.name in options
            }
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with ID, split and label columns; every other column is a feature."""

    rows: DataFrame
    roles: ColumnRoles

    @property
    def features(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in self.roles.key_columns
        ]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(is_train())

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(~is_train())

    def filled(self, run: Run | None = None) -> FeatureMatrix:
        """Impute missing values in every split with the training set medians.

        If ``run`` is given, it persists the ``medians``, which its model needs to score new rows with missing values.
        """

        def fit_medians() -> dict[str, float]:
            return MedianImputer.fit(self.train, self.features, default=0.0).medians

        medians = run.keep_document("medians", fit_medians) if run else fit_medians()
        return replace(self, rows=MedianImputer(medians).transform(self.rows))

    def only(self, features: Sequence[str]) -> FeatureMatrix:
        """Select the key columns and the given features, in order, across all splits."""
        return replace(
            self, rows=select_columns(self.rows, features, keep=self.roles.key_columns)
        )

    def oversample(
        self, run: Run, seed: int, probe_settings: ProbeSettings | None = None
    ) -> RebalanceResult:
        """Oversample the training set with ADASYN and report the class counts before and after."""
        result = adasyn(
            self.train,
            self.features,
            self.roles.label,
            self.roles.row_id,
            seed=seed,
            probing=probe_settings,
        )
        run.report(
            "class_counts",
            {
                phase: {
                    "rows": sum(counts.values()),
                    **{
                        name: counts[label]
                        for name, label in self.roles.classes.items()
                    },
                }
                for phase, counts in (
                    ("before", result.before),
                    ("after", result.after),
                )
            },
        )
        return result

    def balanced(self, run: Run, seed: int, rebalancing: str = EXACT) -> BalancedTrain:
        """Materialise the output of :meth:`oversample` for feature scoring and model fitting."""
        if rebalancing == UNBALANCED:
            return BalancedTrain(
                self.train.drop(SPLIT).withColumn(COPY_NO, lit(0)), self, seed
            )
        balanced_df = self.oversample(
            run, seed, ProbeSettings(seed=seed) if rebalancing == APPROXIMATE else None
        ).rows
        return BalancedTrain(
            scratch_table(balanced_df.drop("neighbour_id", "gap")), self, seed
        )


@dataclass(frozen=True)
class SelectionResult:
    """Feature variances, mutual information of those above the threshold, and the selected features, best first."""

    variances: dict[str, float | None]
    scores: dict[str, float]
    selected: list[str]

    def selected_under(self, settings: SelectionSettings) -> list[str]:
        """Return the features ``settings`` would select. The variance threshold must be at least the original one."""
        candidates = selection.above_threshold(
            self.variances, settings.variance_threshold
        )
        return selection.top_features(
            {name: self.scores[name] for name in candidates}, settings.max_features
        )


@dataclass(frozen=True)
class BalancedTrain:
    """Training rows of ``matrix`` plus synthetic rows, which share their source row's ID and have ``copy_no`` >= 1."""

    rows: DataFrame
    matrix: FeatureMatrix
    seed: int

    def shortlist(
        self, settings: SelectionSettings = SelectionSettings()
    ) -> SelectionResult:
        variances = selection.variances(self.rows, self.matrix.features)
        candidates = selection.above_threshold(variances, settings.variance_threshold)
        # A feature's index seeds its tie-breaking noise, so features that only pass a lowered threshold go last.
        candidates.sort(key=lambda name: variances[name] <= selection.MIN_VARIANCE)
        scores = mutual_information(
            self.rows, candidates, self._label, self._keys, seed=self.seed
        )
        return SelectionResult(
            variances, scores, selection.top_features(scores, settings.max_features)
        )

    def with_folds(self) -> BalancedTrain:
        """Assign cross-validation folds if absent. Synthetic rows are ordered after the original rows."""
        if PLAIN_FOLD in self.rows.columns:
            return self
        return replace(
            self,
            rows=assign_folds(
                self.rows, self._label, self._keys, appended=col(COPY_NO) > 0
            ),
        )

    def importance_table(self) -> DataFrame:
        """Compute the mutual information, lasso weight and Boruta rank of each feature."""
        spark = self.rows.sparkSession
        features = self.matrix.features
        scores = run_concurrently(
            spark,
            lambda: mutual_information(
                self.rows, features, self._label, self._keys, seed=self.seed
            ),
            lambda: cross_validated_lasso(
                self.with_folds().rows, features, self._label, PLAIN_FOLD
            ).importances,
            lambda: boruta_rank(
                self.rows, features, self._label, self._keys, seed=self.seed
            ),
        )
        return selection.importance_table(spark, *scores)

    def with_held_out(self, features: Sequence[str]) -> DataFrame:
        """Union the training rows with the original held-out rows, selecting the given features in order."""
        train_df = self.rows.withColumn(SPLIT, lit(TRAIN))
        held_out_df = self.matrix.held_out.withColumn(COPY_NO, lit(0))
        key_cols = [*self._keys, SPLIT, self._label]
        return select_columns(train_df, features, keep=key_cols).unionByName(
            select_columns(held_out_df, features, keep=key_cols)
        )

    @property
    def _label(self) -> str:
        return self.matrix.roles.label

    @property
    def _keys(self) -> tuple[str, str]:
        return self.matrix.roles.row_id, COPY_NO
