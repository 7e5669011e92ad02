"""Test jobs that cannot be expressed in SQL against brute-force references, invariants and held-out metrics."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwright.__main__ import main
from tabwright.catalogue import load_job_sql
from tabwright.errors import InputError, SettingsError
from tabwright.plans import (
    classification,
    cleaning,
    comparisons,
    features,
    scoring,
    selection,
    splits,
    training,
)
from tabwright.plans import passengers as px
from tabwright.plans.scoring import Scorer
from tabwright.sources.sheets import LINE_KEYS
from tabwright.streaming.scoring import stream_score_boardings
from tests import brute_force
from tests.support import assert_same_rows, read_report, run_sql


def load_imputed_features(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    pdf = pd.read_parquet(f"{data_dir}/feature_rows.parquet").sort_values(
        "row_id", ignore_index=True
    )
    feature_cols = list(pdf.columns[3:])
    return (
        pdf.fillna(pdf[pdf.split == "train"][feature_cols].median()).fillna(0),
        feature_cols,
    )


def prepared_by_sql(job, data_dir: str) -> pd.DataFrame:
    """Run a preprocessing job's SQL and expand its indicator lists into 0/1 columns."""
    pdf = run_sql(load_job_sql(job), data_dir).to_pandas()
    return pd.concat(
        [
            pdf.drop(columns=["indicators", "n_indicators"]),
            pdf.indicators.str.get_dummies(),
        ],
        axis=1,
    )


def standardised_predictors(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pd.read_parquet(f"{data_dir}/split_passengers.parquet").set_index("row_id")
    predictors = pdf[list(px.DECK_PREDICTORS)].astype(float)
    predictors = predictors.fillna(predictors.groupby(pdf.split).transform("median"))
    train = predictors[pdf.split == "train"]
    return (
        pdf.assign(deck=pdf.cabin.str[0]),
        ((predictors - train.mean()) / train.std(ddof=0)).to_numpy(),
    )


def held_out_auc(predictions: pd.DataFrame) -> float:
    held_out = predictions[predictions.split != "train"]
    return brute_force.auc(
        held_out.survived.to_numpy(), held_out.probability.to_numpy()
    )


@pytest.fixture(params=["small_tables", "awkward_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_split_writes_all_columns_and_reports_sizes(spark, awkward_tables, tmp_path):
    result = splits.stratified_split(spark, awkward_tables, str(tmp_path)).toPandas()
    raw = pd.read_parquet(f"{awkward_tables}/passengers.parquet")
    assert set(spark.read.parquet(str(tmp_path / "splits")).columns) == {
        *raw.columns,
        "split",
    }
    assert read_report(tmp_path, "split_sizes") == {
        **result.split.value_counts(),
        "left_out": len(raw) - len(result),
    }
    assert sorted(result.row_id) == sorted(raw.row_id[raw.survived.isin([0, 1])])


def test_split_and_impute_matches_imputing_existing_splits(
    spark, awkward_tables, tmp_path
):
    imputed_df = cleaning.split_and_impute(spark, awkward_tables, str(tmp_path / "out"))
    spark.read.parquet(str(tmp_path / "out" / "splits")).write.parquet(
        str(tmp_path / "data" / "split_passengers.parquet")
    )
    expected = run_sql(
        load_job_sql(cleaning.impute_existing_splits), str(tmp_path / "data")
    )
    assert_same_rows(imputed_df.select(expected.column_names).toArrow(), expected)


def test_approx_knn_donors_are_within_distance_tolerance(spark, any_tables):
    pdf, points = standardised_predictors(any_tables)
    is_donor = ((pdf.split == "train") & pdf.deck.notna()).to_numpy()
    result = cleaning.approx_impute_knn(spark, any_tables).collect()
    assert sorted(row.row_id for row in result) == sorted(pdf.index[pdf.deck.isna()])
    for row in result:
        donor_ids = [int(id_) for id_ in row.donor_ids.split(",")]
        query = points[pdf.index.get_loc(row.row_id)]
        donor_indices = pdf.index.get_indexer(donor_ids)
        kth_distance = brute_force.nearest(
            points[is_donor], pdf.index[is_donor].to_numpy(), query, 5
        )[1][-1]
        assert (
            donor_ids == sorted(set(donor_ids))
            and len(donor_ids) == 5
            and is_donor[donor_indices].all()
        )
        assert (
            np.linalg.norm(points[donor_indices] - query, axis=1).max()
            <= 1.08 * kth_distance + 0.008
        )
        assert row.deck == pdf.deck.iloc[donor_indices].mode().min()


def test_cluster_imputation_converges_and_uses_cluster_mode(spark, tables):
    pdf, points = standardised_predictors(tables)
    result = (
        cleaning.impute_cluster_mode(spark, tables)
        .toPandas()
        .set_index("row_id")
        .loc[pdf.index]
    )
    is_train = (pdf.split == "train").to_numpy()
    cluster_ids = result.cluster.to_numpy()
    centroids = np.array(
        [
            points[is_train & (cluster_ids == cluster_id)].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert (
        squared_distances[is_train, cluster_ids[is_train]].sum()
        <= 0.5 * (points[is_train] ** 2).sum()
    )
    modes = (
        pdf.deck[is_train].groupby(result.cluster).agg(lambda decks: decks.mode().min())
    )
    assert result.deck.tolist() == pdf.deck.fillna(result.cluster.map(modes)).tolist()


def test_rebalancing_jobs(spark, any_tables, tmp_path):
    pdf, feature_cols = load_imputed_features(any_tables)
    train = pdf[pdf.split == "train"]
    sample_counts, neighbours = brute_force.adasyn_sample_counts(
        train[feature_cols].to_numpy(),
        train.survived.to_numpy(),
        train.row_id.to_numpy(),
    )
    exact = selection.adasyn(spark, any_tables, str(tmp_path)).toPandas()
    assert exact.groupby("row_id").size().to_dict() == {
        id_: 1 + sample_counts.get(id_, 0) for id_ in train.row_id
    }
    assert (
        read_report(tmp_path, "class_counts")["after"]["survived"]
        == exact.survived.sum()
    )

    approx = selection.approx_adasyn(spark, any_tables).toPandas()
    approx_counts = approx.groupby("row_id").size()
    points = train.set_index("row_id")[feature_cols]
    assert (
        np.mean(
            [
                approx_counts.get(id_, 0) == expected
                for id_, expected in sample_counts.items()
            ]
        )
        > 0.9
    )
    distances = np.linalg.norm(
        points.loc[approx.row_id].to_numpy()
        - points.loc[approx.neighbour_id].to_numpy(),
        axis=1,
    )
    assert np.all(
        distances
        <= 1.2 * np.array([neighbours[id_][1][-1] for id_ in approx.row_id]) + 1e-6
    )


def test_feature_selection_oversamples_only_train_split(
    spark, awkward_tables, tmp_path
):
    report = (
        selection.select_features(spark, awkward_tables, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    output = pd.read_parquet(tmp_path / "features")
    counts = read_report(tmp_path, "class_counts")
    selected = list(report[report.selected].sort_values("rank").index)
    train = output[output.split == "train"]
    assert (
        list(output.columns) == ["row_id", "copy_no", "split", "survived", *selected]
        and len(selected) == 15
    )
    assert (len(train), (train.copy_no == 0).sum()) == (
        counts["after"]["rows"],
        counts["before"]["rows"],
    )
    assert (output[output.split != "train"].copy_no == 0).all()
    assert report.variance[selected].tolist() == pytest.approx(
        train[selected].var(ddof=0).tolist()
    )
    assert (
        not report.passed[["deck_t", "dest_paris"]].any()
        and report.score[~report.passed].isna().all()
    )


def test_importance_methods_identify_strong_predictors(spark, tables):
    importance = (
        selection.importance_table(spark, tables).toPandas().set_index("feature")
    )
    assert (
        sorted(importance.position) == list(range(1, 26))
        and not importance.isna().any().any()
    )
    assert importance.position[["sex_male", "title_mr"]].min() <= 5
    assert importance.boruta_rank[["sex_male", "title_mr"]].min() == 1
    assert (
        importance.lasso_weight["pclass"] > 0 and importance.boruta_rank["deck_t"] > 2
    )


def test_each_importance_method_handles_edge_case_features(
    spark, awkward_tables, tmp_path
):
    pdf, feature_cols = load_imputed_features(awkward_tables)
    x = pdf[pdf.split == "train"][feature_cols].to_numpy()
    y = pdf[pdf.split == "train"].survived.to_numpy()
    lasso = selection.lasso_importance(spark, awkward_tables).toPandas()
    assert lasso.coefficient.tolist() == pytest.approx(
        brute_force.lasso_fit(x, y, lasso.alpha[0])[1:], abs=1e-6
    )
    mutual_info = (
        selection.mutual_information(spark, awkward_tables, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    expected = [brute_force.mutual_information(values, y) for values in x.T]
    assert mutual_info.score[feature_cols].tolist() == pytest.approx(
        expected, abs=3 / np.sqrt(len(y))
    )
    assert list(pd.read_parquet(tmp_path / "features").columns[3:]) == list(
        mutual_info.sort_values("rank").index[:15]
    )
    assert selection.top_features(spark, awkward_tables).columns == list(
        pd.read_parquet(tmp_path / "features").columns
    )
    boruta = (
        selection.boruta_rank(spark, awkward_tables).toPandas().set_index("feature")
    )
    assert set(boruta.status[["deck_t", "dest_paris"]]) == {"rejected"}


def test_training_jobs_match_reference_fit(spark, awkward_tables, tmp_path):
    pdf, feature_cols = load_imputed_features(awkward_tables)
    train = pdf[pdf.split == "train"]
    val = pdf[pdf.split == "val"]
    expected_coefs = brute_force.logistic_fit(
        train[feature_cols].to_numpy(), train.survived.to_numpy()
    )
    coefs = dict(
        training.train_logistic(spark, awkward_tables, str(tmp_path)).collect()
    )
    assert [coefs[name] for name in ["intercept", *feature_cols]] == pytest.approx(
        expected_coefs, abs=1e-4
    )
    assert read_report(tmp_path / "model", "model")["features"] == feature_cols
    assert read_report(tmp_path, "medians") == pytest.approx(
        train[feature_cols].median().to_dict()
    )

    expected_probs = brute_force.probabilities(
        val[feature_cols].to_numpy(), expected_coefs
    )
    predictions = training.predict(spark, awkward_tables).toPandas().set_index("row_id")
    assert predictions.probability[val.row_id].tolist() == pytest.approx(
        expected_probs, abs=1e-4
    )
    val_metrics = (
        training.train_and_evaluate(spark, awkward_tables)
        .where("split = 'val'")
        .first()
    )
    assert val_metrics.accuracy == pytest.approx(
        ((expected_probs > 0.5) == val.survived).mean()
    )
    assert val_metrics.auc == pytest.approx(
        brute_force.auc(val.survived.to_numpy(), expected_probs), abs=1e-3
    )
    with pytest.raises(SettingsError):
        training.train_and_evaluate(spark, awkward_tables, model_type="boosting")


def test_forest_meets_held_out_auc_threshold(spark, tables):
    assert held_out_auc(training.train_forest(spark, tables).toPandas()) >= 0.8


@pytest.mark.parametrize(
    "overrides", [{"trees": 0}, {"max_depth": 31}, {"max_bins": 1}]
)
def test_invalid_forest_settings_fail_fast(spark, small_tables, tmp_path, overrides):
    with pytest.raises(SettingsError, match="a forest needs"):
        training.train_forest(spark, small_tables, str(tmp_path), **overrides)
    assert not list(tmp_path.iterdir())


def test_grid_search_saves_model_with_best_hyperparameters(
    spark, small_tables, tmp_path
):
    results = training.grid_search(spark, small_tables, str(tmp_path)).toPandas()
    (best,) = results[results.best].itertuples()
    assert len(results) == 24 and best.mean_accuracy == results.mean_accuracy.max()
    saved = read_report(tmp_path / "model", "model")["settings"]
    defaults = {"class_weights": None, "max_passes": 100}
    assert saved == {
        "c": best.c,
        "penalty": best.penalty,
        "balanced": best.class_weight == "balanced",
        **defaults,
    }


def test_comparison_jobs_match_independent_fits(spark, small_tables):
    pdf = prepared_by_sql(features.prepare_features, small_tables).set_index("row_id")
    feature_cols = list(pdf.columns[2:])
    is_train = pdf.split == "train"
    is_val = pdf.split == "val"
    imputed = run_sql(
        load_job_sql(cleaning.impute_existing_splits), small_tables
    ).to_pandas()
    fare = imputed.set_index("row_id").fare[pdf.index]
    p05, q1, median, q3, p95 = fare[is_train].quantile([0.05, 0.25, 0.5, 0.75, 0.95])
    iqr_bounds = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))

    def compute_validation_auc(treated_fare, fit_mask=is_train, robust=False):
        x = pdf[feature_cols].astype(float).assign(fare=treated_fare)
        standard = list(px.STANDARDISED)
        minmax = list(px.MINMAX_SCALED)
        x[standard] = (x[standard] - x[standard][fit_mask].mean()) / x[standard][
            fit_mask
        ].std(ddof=0)
        x[minmax] = (x[minmax] - x[minmax][fit_mask].min()) / (
            x[minmax][fit_mask].max() - x[minmax][fit_mask].min()
        )
        x = x.assign(fare=(treated_fare - median) / (q3 - q1)) if robust else x
        coefs = brute_force.logistic_fit(
            x[fit_mask].to_numpy(), pdf.survived[fit_mask].to_numpy()
        )
        return brute_force.auc(
            pdf.survived[is_val].to_numpy(),
            brute_force.probabilities(x[is_val].to_numpy(), coefs),
        )

    expected = {
        "none": compute_validation_auc(fare),
        "log": compute_validation_auc(np.log1p(fare.where(fare > -1, 0))),
        "winsorize": compute_validation_auc(fare.mask(is_train, fare.clip(p05, p95))),
        "clip": compute_validation_auc(fare.mask(is_train, fare.clip(*iqr_bounds))),
        "remove": compute_validation_auc(fare, is_train & fare.between(*iqr_bounds)),
        "robust": compute_validation_auc(fare, robust=True),
    }
    actual = comparisons.compare_outlier_treatments(spark, small_tables).toPandas()
    actual = actual.query("split == 'val'").set_index("treatment")
    assert actual.auc.to_dict() == pytest.approx(expected, abs=1e-9)
    assert actual.n_train["remove"] == (is_train & fare.between(*iqr_bounds)).sum()
    imputer_metrics = (
        comparisons.compare_deck_imputers(spark, small_tables)
        .toPandas()
        .set_index("method")
    )
    assert imputer_metrics.auc.to_dict() == {
        "neighbours": pytest.approx(expected["none"]),
        "clusters": pytest.approx(expected["none"], abs=0.05),
    }


def test_classification_pipeline_meets_target_auc_and_resumes(spark, tables, tmp_path):
    predictions = classification.classify_passengers(
        spark, tables, str(tmp_path)
    ).toPandas()
    assert held_out_auc(predictions) >= px.TARGET_AUC and predictions.row_id.is_unique
    saved_metrics = (
        pd.read_parquet(tmp_path / "metrics")
        .set_index(["split", "metric", "label"])
        .value
    )
    val = predictions[predictions.split == "val"]
    assert saved_metrics["val", "auc", "all"] == pytest.approx(held_out_auc(val))
    assert saved_metrics["val", "accuracy", "all"] == pytest.approx(
        (val.prediction == val.survived).mean()
    )
    scorer = Scorer.load(spark, str(tmp_path))
    assert list(scorer.model.features) == read_report(tmp_path, "selected_features")
    assert len(scorer.model.features) == 15

    resumed_df = classification.classify_passengers(spark, tables, str(tmp_path))
    assert_same_rows(resumed_df.toArrow(), pa.Table.from_pandas(predictions))
    stages = [row.stage for row in spark.read.json(str(tmp_path / "actions")).collect()]
    assert (stages.count("evaluate"), stages.count("train")) == (2, 1)


def test_saved_pipeline_scores_new_rows_without_training_data(
    spark, small_tables, tmp_path
):
    model_dir = str(tmp_path / "run")
    input_dir = tmp_path / "arrivals"
    classification.classify_passengers(spark, small_tables, model_dir)
    input_dir.mkdir()
    shutil.copy(f"{small_tables}/boardings.parquet", input_dir)
    expected = Scorer.load(spark, model_dir).score(
        px.distinct_boardings(spark, small_tables), [px.BOARDING_ID]
    )
    for job in (scoring.score_new_rows, stream_score_boardings):
        scored_df = job(spark, str(input_dir), model_dir=model_dir)
        assert_same_rows(
            scored_df.select(expected.columns).toArrow(), expected.toArrow()
        )
    with pytest.raises(InputError, match="no saved passenger preparation"):
        scoring.score_new_rows(spark, str(input_dir), model_dir=str(input_dir))


def test_leakage_columns_and_held_out_labels_do_not_affect_predictions(
    spark, small_tables, tmp_path
):
    baseline_df = classification.classify_passengers(
        spark, small_tables, str(tmp_path / "first")
    )
    (tmp_path / "data").mkdir()
    pq.write_table(
        pq.read_table(f"{small_tables}/passengers.parquet").drop_columns(
            list(px.LEAKAGE_COLUMNS)
        ),
        tmp_path / "data" / "passengers.parquet",
    )
    flipped_labels_df = spark.read.parquet(
        str(tmp_path / "first" / "splits")
    ).selectExpr(
        "* except (survived)", "if(split = 'train', survived, 1 - survived) as survived"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "second" / "splits"))
    rerun_df = classification.classify_passengers(
        spark, str(tmp_path / "data"), str(tmp_path / "second")
    )
    assert_same_rows(
        rerun_df.drop("survived").toArrow(), baseline_df.drop("survived").toArrow()
    )


def test_pipeline_stops_after_failed_stage(spark, small_tables, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_tables}/passengers.parquet").drop_columns("fare"),
        tmp_path / "passengers.parquet",
    )
    with pytest.raises(InputError, match="fare"):
        classification.classify_passengers(spark, str(tmp_path), str(tmp_path / "out"))
    assert [
        (row.stage, row.outcome)
        for row in spark.read.json(str(tmp_path / "out" / "actions")).collect()
    ] == [("load", "failed")]


def test_prepare_features_requires_train_rows(spark, small_tables, tmp_path):
    held_out_df = spark.read.parquet(f"{small_tables}/split_passengers.parquet").where(
        "split != 'train'"
    )
    held_out_df.write.parquet(str(tmp_path / "split_passengers.parquet"))
    with pytest.raises(InputError, match="train"):
        features.prepare_features(spark, str(tmp_path))


@pytest.mark.parametrize("donors", [0, 1, 3])
def test_prepare_features_matches_sql_with_few_deck_donors(
    spark, small_tables, tmp_path, donors
):
    table = pq.read_table(f"{small_tables}/split_passengers.parquet")
    train_indices = np.flatnonzero(table["split"].to_numpy() == "train")
    cabin_by_index = dict(zip(train_indices[:donors].tolist(), ["B1", "C2", "C3"]))
    cabins = pa.array(
        [cabin_by_index.get(index) for index in range(table.num_rows)], pa.string()
    )
    pq.write_table(
        table.drop_columns("cabin").append_column("cabin", cabins),
        tmp_path / "split_passengers.parquet",
    )
    job = features.prepare_features
    assert_same_rows(
        job(spark, str(tmp_path)).toArrow(), run_sql(load_job_sql(job), str(tmp_path))
    )


def test_classify_with_tuning_writes_all_reports(spark, awkward_tables, tmp_path):
    assert (
        held_out_auc(
            classification.classify_with_tuning(
                spark, awkward_tables, str(tmp_path)
            ).toPandas()
        )
        >= 0.7
    )
    assert {path.name for path in (tmp_path / "reports").iterdir()} == {
        "numeric_summary",
        "box_figures",
        "nulls",
        "class_balance",
        "split_statistics",
        "normality",
        "variances",
        "correlated_pairs",
        "importance",
        "grid_search",
        "confusion_matrix",
        "roc_curve",
        "class_report",
    }
    assert read_report(tmp_path, "selected_features")[:8] == [
        *px.NUMERIC_FEATURES,
        "sex_male",
        "title_Mr",
    ]
    assert read_report(tmp_path, "best_setting")["c"] in px.C_GRID


def choose_target(prompt: str) -> str:
    """Stub a language model with hard-coded test responses."""
    return "target" if "target:" in prompt else "stop"


def test_cli_loads_adviser_by_import_path(spark, small_tables, tmp_path):
    adviser_option = f"adviser={__name__}:choose_target"
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "guided_exploration",
                small_tables,
                "--set",
                adviser_option,
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert set(pd.read_parquet(result_path).section) == {"shape", "missing", "target"}


def test_cli_runs_job_and_reports_errors(spark, small_tables, tmp_path, capsys):
    assert (
        main(
            [
                "stratified_split",
                small_tables,
                "--set",
                "seed=7",
                "--result",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert set(pd.read_parquet(tmp_path / "result").split) == {"train", "val", "test"}
    assert main(["preview", str(tmp_path)]) == 1
    assert "no parquet table" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["preview", small_tables, "--set", "seed=7"])
