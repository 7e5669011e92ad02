"""Preprocessing pipeline from raw passengers to numeric features. Fitted steps can be saved and applied to new rows.

Ticket counts and destinations are computed from the full dataset, without using labels. Age, fare and class are imputed
with per-split medians. All other steps are fitted on the training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tabwright.errors import InputError
from tabwright.functions.columns import require_columns
from tabwright.operators.columns import drop_columns
from tabwright.operators.derive import summarise_keys
from tabwright.operators.encode import MAX_CATEGORIES, OneHotEncoder, category_counts
from tabwright.operators.impute import (
    GroupMedianImputer,
    MedianImputer,
    impute_constant,
)
from tabwright.operators.impute_similar import NeighbourImputer
from tabwright.operators.lookup import LookupTable
from tabwright.operators.neighbours import NeighbourIndex
from tabwright.operators.scale import Scaler
from tabwright.operators.splitting import SPLIT, TRAIN, is_train
from tabwright.plans import passengers as px
from tabwright.session import run_concurrently
from tabwright.sources import files
from tabwright.sources.scratch import materialize, scratch_table

IMPUTED_COLUMNS = ("pclass", "age", "fare", "embarked", "deck")
_IMPUTED_PER_SPLIT = ("pclass", "age", "fare")


def summarise_tickets(passengers_df: DataFrame, order: str = px.ROW_ID) -> DataFrame:
    """Compute ``ticket_count`` and ``first_home_dest`` for each ticket."""
    require_columns(
        passengers_df, ["ticket", "home_dest", order], "summarising tickets"
    )
    return summarise_keys(passengers_df, "ticket", "ticket_count", ["home_dest"], order)


def build_ticket_lookup(passengers_df: DataFrame) -> LookupTable:
    return LookupTable.build(summarise_tickets(passengers_df), ["ticket"])


def derive_features(
    rows: DataFrame, ticket_lookup: LookupTable, newcomers: bool = False
) -> DataFrame:
    """Replace name and ticket with ``title`` and ``ticket_count``, impute destinations and drop the leakage columns.

    Set ``newcomers`` for rows not already counted in ``ticket_lookup``, so each includes itself in its ticket count.
    """
    require_columns(rows, ["name", "ticket", "home_dest"], "deriving features")
    with_title_df = drop_columns(px.with_title(rows), ["name", *px.LEAKAGE_COLUMNS])
    derived_df = ticket_lookup.attach(with_title_df).withColumns(
        {
            "home_dest": coalesce("home_dest", "first_home_dest", lit(px.UNKNOWN)),
            "ticket_count": coalesce(col("ticket_count") + int(newcomers), lit(1)),
        }
    )
    return drop_columns(derived_df, ["ticket", "first_home_dest"])


@dataclass(frozen=True)
class PassengerImputer:
    """Imputes missing passenger attributes and derives the deck from the cabin.

    Age is first imputed by class and sex. Remaining nulls in age, class and fare use per-split medians, and a missing
    embarkation port uses the default.
    """

    by_age_group: GroupMedianImputer
    by_split: GroupMedianImputer

    @classmethod
    def fit(cls, rows: DataFrame) -> PassengerImputer:
        require_columns(
            rows, [SPLIT, "sex", "embarked", *px.MEASURE_COLUMNS], "filling gaps"
        )
        age_imputer = GroupMedianImputer.fit(rows, ["age"], [SPLIT, *px.AGE_GROUP_KEYS])
        age_imputed_df = age_imputer.transform(
            rows.select(SPLIT, "sex", *px.MEASURE_COLUMNS)
        )
        return cls(
            age_imputer,
            GroupMedianImputer.fit(age_imputed_df, px.MEASURE_COLUMNS, [SPLIT]),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        imputed_df = self.by_split.transform(
            self.by_age_group.transform(rows), 0.0, _IMPUTED_PER_SPLIT
        )
        return _with_port_and_deck(imputed_df)


def fit_deck_imputer(imputed_df: DataFrame, tolerance: float = 0.0) -> NeighbourImputer:
    train_df = imputed_df.filter(is_train())
    return NeighbourImputer.fit(
        train_df,
        "deck",
        px.DECK_PREDICTORS,
        px.ROW_ID,
        default=px.UNKNOWN,
        tolerance=tolerance,
    )


def impute_splits(rows: DataFrame) -> DataFrame:
    """Impute :data:`IMPUTED_COLUMNS` for rows already assigned to a split."""
    imputed_df = scratch_table(PassengerImputer.fit(rows).transform(rows))
    return fit_deck_imputer(imputed_df).transform(imputed_df)


@dataclass(frozen=True)
class CleaningResult:
    """Rows with derived features, plus the fitted lookup and imputers. Only ``deck`` and ``sex`` may still be null."""

    rows: DataFrame
    tickets: LookupTable
    ages: GroupMedianImputer
    train_medians: MedianImputer


def clean(rows: DataFrame, reference_df: DataFrame | None = None) -> CleaningResult:
    """Derive and impute features for rows already assigned to a split.

    Ticket counts are computed from ``reference_df``, if given.
    """
    require_columns(
        rows, [px.ROW_ID, SPLIT, px.LABEL, *px.DETAIL_COLUMNS], "preparing features"
    )
    rows = rows.select(px.ROW_ID, SPLIT, px.LABEL, *px.DETAIL_COLUMNS)
    if rows.filter(is_train()).isEmpty():
        raise InputError(
            f"preparing features needs rows whose {SPLIT} is {TRAIN!r}, and there are none"
        )
    ticket_lookup, imputer = run_concurrently(
        rows.sparkSession,
        lambda: build_ticket_lookup(rows if reference_df is None else reference_df),
        lambda: PassengerImputer.fit(rows),
    )
    medians = imputer.by_split.of_group(is_train(), default=0.0)
    imputed_df = medians.transform(
        imputer.transform(
            px.with_common_destinations(derive_features(rows, ticket_lookup))
        )
    )
    return CleaningResult(
        scratch_table(imputed_df), ticket_lookup, imputer.by_age_group, medians
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing pipeline that transforms raw passenger records into the features used in training."""

    tickets: LookupTable
    ages: GroupMedianImputer
    medians: MedianImputer
    decks: NeighbourImputer
    encoder: OneHotEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls, cleaned: CleaningResult, max_categories: int = MAX_CATEGORIES
    ) -> Preparation:
        train_df = cleaned.rows.filter(is_train())
        deck_imputer, scaler, counts_by_category = run_concurrently(
            train_df.sparkSession,
            lambda: fit_deck_imputer(train_df),
            lambda: Scaler.fit(
                train_df, standard=px.STANDARDISED, minmax=px.MINMAX_SCALED
            ),
            lambda: category_counts(train_df, px.CATEGORY_FEATURES, max_categories),
        )
        # KNN imputation only assigns existing decks, so the categories are known without running the neighbour search.
        null_deck_count = counts_by_category.pop(("deck", None), 0)
        if null_deck_count and not deck_imputer.can_vote:
            counts_by_category["deck", deck_imputer.default] = null_deck_count
        encoder = OneHotEncoder.from_counts(
            counts_by_category, px.CATEGORY_FEATURES, train_df.columns
        )
        return cls(
            cleaned.tickets,
            cleaned.ages,
            cleaned.train_medians,
            deck_imputer,
            encoder,
            scaler,
        )

    @property
    def features(self) -> list[str]:
        """The names of the feature columns, in order."""
        return [*px.NUMERIC_FEATURES, *self.encoder.outputs]

    def finish(self, cleaned_df: DataFrame) -> DataFrame:
        """Impute decks, then scale and encode the cleaned rows. Non-feature columns precede the :attr:`features`."""
        scaled_df = self.scaler.transform(self.decks.transform(cleaned_df))
        other_columns = [
            name for name in scaled_df.columns if name not in px.NUMERIC_FEATURES
        ]
        return self.encoder.transform(
            scaled_df.select(*other_columns, *px.NUMERIC_FEATURES)
        )

    def transform(
        self, newcomers: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Compute features for new passengers in the same way as for training rows, treating each row independently.

        ``newcomers`` may be scanned several times, so it should be a table or a checkpoint.
        """
        require_columns(
            newcomers,
            [*passthrough_columns, *px.DETAIL_COLUMNS],
            "preparing new passengers",
        )
        lookup = self.tickets.narrowed_to(newcomers)
        derived_df = derive_features(
            newcomers.select(*passthrough_columns, *px.DETAIL_COLUMNS),
            lookup,
            newcomers=True,
        )
        age_imputed_df = self.ages.transform(
            px.with_common_destinations(derived_df).withColumn(SPLIT, lit(TRAIN))
        ).drop(SPLIT)
        return self.finish(
            materialize(
                _with_port_and_deck(self.medians.transform(age_imputed_df))
            ).frame
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. State that grows with the data is stored as tables, and the rest as JSON."""
        run_concurrently(
            spark,
            lambda: self.tickets.save(f"{path}/tickets"),
            lambda: self.ages.medians.save(f"{path}/ages"),
            lambda: self.decks.donors.save(spark, f"{path}/donors"),
        )
        files.write_json(
            spark,
            f"{path}/preparation.json",
            {
                "sizes": {"tickets": self.tickets.size, "ages": self.ages.medians.size},
                "medians": self.medians.medians,
                "deck_scaler": asdict(self.decks.scaler),
                "encoder": asdict(self.encoder),
                "scaler": asdict(self.scaler),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        metadata = files.read_json(spark, f"{path}/preparation.json")
        sizes = metadata["sizes"]
        tickets_df, ages_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("tickets", "ages")
        )
        index = NeighbourIndex.load(spark, f"{path}/donors")
        return cls(
            tickets=LookupTable(tickets_df, ("ticket",), sizes["tickets"]),
            ages=GroupMedianImputer(
                LookupTable(ages_df, (SPLIT, *px.AGE_GROUP_KEYS), sizes["ages"]),
                ("age",),
            ),
            medians=MedianImputer(metadata["medians"]),
            decks=NeighbourImputer(
                "deck", px.UNKNOWN, Scaler(**metadata["deck_scaler"]), index
            ),
            encoder=OneHotEncoder.from_dict(metadata["encoder"]),
            scaler=Scaler(**metadata["scaler"]),
        )

    @staticmethod
    def load_encoder(spark: SparkSession, path: str) -> OneHotEncoder:
        """Load only the one-hot encoder of a saved pipeline, without reading its tables."""
        return OneHotEncoder.from_dict(
            files.read_json(spark, f"{path}/preparation.json")["encoder"]
        )


def prepare(
    rows: DataFrame,
    reference_df: DataFrame | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> tuple[Preparation, DataFrame]:
    """Fit the preprocessing pipeline on rows already assigned to a split, and return it with the transformed rows."""
    cleaned = clean(rows, reference_df)
    preparation = Preparation.fit(cleaned, max_categories)
    return preparation, preparation.finish(cleaned.rows)


def _with_port_and_deck(rows: DataFrame) -> DataFrame:
    return px.with_deck(impute_constant(rows, {"embarked": px.DEFAULT_PORT}))
