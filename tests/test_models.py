"""Tests that models beat a naive baseline on held-out data, without data leakage."""

import numpy as np
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from quarterbook.lineage.inference import infer_successions
from quarterbook.models import (
    fte,
    name_matches,
    queries,
    revisions,
    trajectories,
    types,
)
from quarterbook.sources.inputs import read_table, read_tables
from tests.small_release import ledger_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    run_sql,
    to_sorted_tuples,
)


def count(from_clause, data_dir):
    return to_sorted_tuples(run_sql(f"SELECT count(*) {from_clause}", data_dir))[0][0]


def test_name_match_model_meets_auc_threshold(spark, sample_dir):
    scored = queries.learn_name_matches(spark, sample_dir).toPandas()
    pos_scores, neg_scores = (
        scored.score[scored.is_match == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.9
    assert scored.score.between(0, 1).all()
    assert len(scored) == count(
        "FROM name_reviews JOIN organisations ON id = organisation_id AND name IS NOT NULL "
        "WHERE is_match IS NULL OR raised_at >= '2025-01-01'",
        sample_dir,
    )


def test_saved_model_is_reused_without_retraining(spark, sample_dir, store):
    tables = read_tables(spark, sample_dir, "name_reviews", "organisations")
    features_df = name_matches.build_proposal_features(*tables)
    with store.transaction() as transaction:
        model = name_matches.load_or_train_model(transaction, features_df)
    with store.transaction() as transaction:
        assert (
            name_matches.load_or_train_model(transaction, features_df.limit(0)) == model
        )
        shuffled_df = features_df.repartition(5)
        assert (
            name_matches.load_or_train_model(transaction, shuffled_df, relearn=True)
            == model
        )


def test_forecasts_beat_previous_quarter_baseline(spark, sample_dir):
    forecasts = queries.forecast_fte(spark, sample_dir).toPandas()
    model_error, baseline_error = (
        (forecasts[prediction_col] / forecasts.actual_fte - 1).abs().median()
        for prediction_col in ("forecast_fte", "previous_fte")
    )
    assert len(forecasts) >= 200 and model_error <= 0.9 * baseline_error


def test_forecasts_cover_latest_quarter_without_leakage(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "staff_ledger")
    expected = run_sql(
        """
        SELECT series_id, organisation_id, n.year, n.quarter, b.fte AS previous_fte,
            n.fte AS actual_fte
        FROM (
            FROM best WHERE fte > 0 QUALIFY period = max(period) OVER (PARTITION BY series_id)
        ) n JOIN best b USING (series_id, organisation_id)
        WHERE b.period = n.period - 1 AND b.fte > 0
        """,
        awkward_dir,
        best=run_reference_sql("best_known", awkward_dir),
    )
    forecasts = fte.forecast_fte(ledger_df).toArrow()
    assert_same_rows(forecasts, expected, ["forecast_fte"])
    assert all(0 < value < np.inf for value in forecasts["forecast_fte"].to_pylist())
    perturbed_df = ledger_df.withColumn(
        "fte", expr("if(year = 2023 AND quarter = 4 AND fte > 0, 7, fte)")
    )
    assert_same_rows(fte.forecast_fte(perturbed_df), forecasts, ["actual_fte"])


def test_fte_imputation_beats_global_ratio_baseline(spark, sample_dir):
    imputed = queries.impute_missing_fte(spark, sample_dir).toPandas()
    eval_set = imputed[imputed.fte.between(0, imputed.headcount)]
    train_sql = (
        "FROM staff_ledger WHERE headcount > 0 AND fte IS NOT NULL AND id NOT LIKE '%0'"
    )
    [(global_ratio,)] = to_sorted_tuples(
        run_sql(f"SELECT sum(fte) / sum(headcount) {train_sql}", sample_dir)
    )
    model_error = (
        (eval_set.estimated_fte - eval_set.fte).abs() / eval_set.headcount
    ).mean()
    baseline_error = (global_ratio - eval_set.fte / eval_set.headcount).abs().mean()
    assert len(eval_set) >= 200 and model_error <= 0.5 * baseline_error


def test_fte_imputation_covers_all_targets_without_leakage(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "staff_ledger")
    is_held_out = col("id").endswith("0")
    imputed = fte.impute_fte(ledger_df, is_held_out).toArrow()
    targets_sql = (
        "FROM staff_ledger WHERE headcount > 0 AND (fte IS NULL OR id LIKE '%0')"
    )
    assert imputed.num_rows == count(targets_sql, awkward_dir)
    assert all(
        0 <= estimate <= headcount
        for headcount, estimate in to_sorted_tuples(
            imputed, "headcount", "estimated_fte"
        )
    )
    perturbed_df = ledger_df.withColumn(
        "fte", when(is_held_out, 1).otherwise(col("fte"))
    )
    assert_same_rows(
        fte.impute_fte(perturbed_df.repartition(5), is_held_out), imputed, ["fte"]
    )


def test_revision_probabilities_beat_base_rate(spark, sample_dir):
    predictions = queries.predict_revisions(spark, sample_dir).toPandas()
    pairs = run_reference_sql("headcount_pairs", sample_dir).to_pandas()
    base_rate = (pairs.revision[pairs.year < 2022] != 0).mean()
    assert len(predictions) == (pairs.year >= 2022).sum() >= 1000
    model_brier, baseline_brier = (
        ((prob - predictions.revised) ** 2).mean()
        for prob in (predictions.probability, base_rate)
    )
    assert model_brier <= 0.9 * baseline_brier


def test_restatement_does_not_leak_into_revision_prediction(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "staff_ledger")
    is_future_restatement = (
        "original = 'Restated' AND year >= 2023 AND headcount IS NOT NULL"
    )
    perturbed_df = ledger_df.withColumn(
        "headcount", expr(f"if({is_future_restatement}, 30, headcount)")
    )
    predictions, perturbed_predictions = (
        revisions.predict_revisions(df, 2022)
        .where("year = 2022 OR quarter = 1")
        .toArrow()
        for df in (ledger_df, perturbed_df)
    )
    assert_same_rows(perturbed_predictions, predictions, ["revised"])
    assert all(0 <= value <= 1 for value in predictions["probability"].to_pylist())


def test_type_classifier_meets_accuracy_threshold(spark, sample_dir):
    predictions = queries.classify_organisation_type(spark, sample_dir).toPandas()
    eval_set = predictions.dropna(subset="actual_type")
    assert predictions.predicted_type.notna().all()
    assert (
        len(eval_set) >= 100
        and (eval_set.predicted_type == eval_set.actual_type).mean() >= 0.75
    )


def test_type_is_predicted_from_name_case_insensitively(spark):
    labelled = [(f"{word} Fund", "Fund") for word in "ABC"] + [
        (f"{w} Board", "Board") for w in "ABCD"
    ]
    unlabelled = [("SALT FUND", None), ("salt fund", None), ("???", None), (None, None)]
    org_rows = [
        {"id": str(n), "name": name, "type": t}
        for n, (name, t) in enumerate(labelled + unlabelled)
    ]
    orgs_df = make_input_df(spark, "organisations", org_rows)
    assert to_sorted_tuples(
        types.classify_types(orgs_df), "name", "predicted_type"
    ) == [
        ("???", "Board"),
        ("SALT FUND", "Fund"),
        ("salt fund", "Fund"),
    ]
    assert set(
        to_sorted_tuples(types.classify_types(orgs_df, lit(True)), "predicted_type")
    ) == {(None,)}


def test_trajectory_features_match_reference_sql(spark, data_dir):
    expected = run_sql(
        """
        SELECT series_id, organisation_id, avg(ratio) AS growth, avg(abs(ratio - 1)) AS movement
        FROM (
            SELECT series_id, organisation_id, least(greatest(n.fte / b.fte, 0.9), 1.1) AS ratio
            FROM best n JOIN best b USING (series_id, organisation_id)
            WHERE b.period = n.period - 1 AND b.fte > 0 AND n.fte > 0
        )
        GROUP BY ALL HAVING count(*) >= 8
        """,
        data_dir,
        best=run_reference_sql("best_known", data_dir),
    )
    assert_same_rows(
        queries.cluster_trajectories(spark, data_dir), expected, ["cluster_id"]
    )


def test_clustering_has_low_inertia_and_is_deterministic(spark, sample_dir):
    ledger_df = read_table(spark, sample_dir, "staff_ledger")
    clustered = trajectories.cluster_trajectories(ledger_df).toArrow()
    assignments = clustered.to_pandas()
    points = assignments[["growth", "movement"]]
    inertia = (
        ((points - points.groupby(assignments.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    assert inertia <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert_same_rows(
        trajectories.cluster_trajectories(ledger_df.repartition(5)), clustered
    )


def test_infer_successions_recovers_held_out_links(spark, sample_dir):
    table_names = (
        "staff_ledger",
        "organisations",
        "group_spells",
        "organisation_links",
    )
    *tables, links_df = read_tables(spark, sample_dir, *table_names)
    key_cols = ("predecessor_id", "successor_id")
    is_held_out = isnotnull("successor_id") & (col("predecessor_id") < "8")
    held_out, known = (
        set(to_sorted_tuples(links_df.where(condition), *key_cols))
        for condition in (is_held_out, ~is_held_out)
    )
    inferred = set(
        to_sorted_tuples(
            infer_successions(*tables, links_df.where(~is_held_out)), *key_cols
        )
    )
    assert not inferred & known
    assert len(inferred & held_out) >= 0.7 * len(inferred)
    assert len(inferred & held_out) >= 0.6 * len(held_out)
    # About half of mergers are undetectable: the data ends beforehand, or very few staff transfer.
    for link_type, min_recall in {"rename": 0.7, "split": 0.6, "merger": 0.4}.items():
        expected = set(
            to_sorted_tuples(
                links_df.where(is_held_out & (col("link_type") == link_type)), *key_cols
            )
        )
        assert len(inferred & expected) >= min_recall * len(expected) > 0, link_type


def test_infer_successions_detects_ambiguous_renames_and_many_to_one_mergers(spark):
    regions = ("North", "South", "East", "West")
    predecessors = [(1, f"{region} Salt Office", 500) for region in regions]
    successors = [(1, f"{region} Salt Agency", 500) for region in regions]
    predecessors += [
        (2, "Salt Office", 500),
        (2, "Mill Office", 400),
        (2, "Tiny Office", 5),
    ]
    successors += [(2, "Salt and Mill Office", 900)]
    org_rows, ledger_rows = [], []
    for orgs, bound, quarter in ((predecessors, "end", 1), (successors, "start", 2)):
        for series_id, name, headcount in orgs:
            org = {"id": name, "series_id": series_id, "name": name, "type": "Agency"}
            org_rows.append(org | {f"{bound}_year": 2025, f"{bound}_quarter": quarter})
            overrides = {
                "series_id": series_id,
                "organisation_id": name,
                "headcount": headcount,
            }
            ledger_rows.append(ledger_row(name, quarter, **overrides))
    memberships = [
        {"organisation_id": org["id"], "group_id": "pans"} for org in org_rows
    ]
    inferred_df = infer_successions(
        make_input_df(spark, "staff_ledger", ledger_rows),
        make_input_df(spark, "organisations", org_rows),
        make_input_df(spark, "group_spells", memberships),
        make_input_df(spark, "organisation_links"),
    )
    assert to_sorted_tuples(
        inferred_df, "link_type", "predecessor_name", "successor_name"
    ) == [
        ("merger", "Mill Office", "Salt and Mill Office"),
        ("merger", "Salt Office", "Salt and Mill Office"),
        *(
            ("rename", f"{region} Salt Office", f"{region} Salt Agency")
            for region in sorted(regions)
        ),
    ]
