"""Tests that the models beat rule-based baselines on held-out data and do not leak future data."""

from datetime import date
from itertools import batched, islice, product, repeat

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide import read_billing
from ebbtide.models import training
from ebbtide.models.clusters import cluster_churned_accounts
from ebbtide.models.internal_accounts import (
    MODEL_NAME,
    REVIEW_LIST_TABLE,
    classify_accounts,
)
from ebbtide.models.outcomes import CHURN_RISK, WINBACK
from ebbtide.queries import predictions
from ebbtide.queries.predictions_sql import CHURN_OUTCOMES, WINBACK_OUTCOMES
from tests.compare import run_sql
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.rows import at, make_billing, collect_rows, collect_column

CUTOFF = date(2026, 3, 1)


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * (~y_true).sum()
    )


def f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


def validate_and_join_baseline(scores_df, reference_sql, folder):
    """Check that the scores cover the expected accounts and outcomes, and return them with a `baseline` column."""
    scored = scores_df.toArrow().to_pandas()
    expected = run_sql(reference_sql, folder).to_pandas()
    merged = scored.merge(expected, on=list(scored.columns[:2]), validate="one_to_one")
    assert len(merged) == len(scored) == len(expected) > 0
    assert merged[scored.columns[2]].between(0, 1).all()
    return merged


def test_churn_risk_beats_monthly_subscription_count_baseline_and_is_calibrated(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    scored = validate_and_join_baseline(
        predictions.churn_risk_scores(spark, folder), CHURN_OUTCOMES, folder
    )
    assert (
        roc_auc(scored.churned, scored.risk)
        > roc_auc(scored.churned, scored.baseline) + 0.02
    )
    assert scored.risk.mean() == pytest.approx(scored.churned.mean(), abs=0.03)


def test_winback_propensity_ranks_at_least_as_well_as_recency_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scored = validate_and_join_baseline(
        predictions.winback_propensity(spark, folder), WINBACK_OUTCOMES, folder
    )
    baseline_auc = roc_auc(scored.returned, scored.baseline)
    assert roc_auc(scored.returned, scored.propensity) > baseline_auc - 0.01


@pytest.mark.parametrize(
    ("model", "statement"),
    [(CHURN_RISK, CHURN_OUTCOMES), (WINBACK, WINBACK_OUTCOMES)],
    ids=["risk", "winback"],
)
def test_scores_do_not_leak_data_on_or_after_cutoff(
    spark, tmp_path, warehouse, model, statement
):
    folder = write_tables(generate_edge_case_tables(seed=5), tmp_path / "tables")
    billing = read_billing(spark, folder)
    scored = validate_and_join_baseline(
        model.backtest(billing, warehouse, CUTOFF), statement, folder
    )

    has_started = F.col("started_at") < at("2026-03-01")
    ends_later = F.col("ended_at") >= at("2026-03-01")
    masked_df = billing.subscriptions.where(has_started | ~ends_later).withColumns(
        {
            "started_at": F.when(has_started, F.col("started_at")).otherwise(
                at("2099-01-01")
            ),
            "ended_at": F.when(~ends_later, F.col("ended_at")),
            "status": F.when(
                ends_later & (F.col("status") == "cancelled"), "active"
            ).otherwise(F.col("status")),
        }
    )
    masked_billing = billing.with_tables(subscriptions=masked_df)
    model.train(masked_billing, warehouse, CUTOFF)
    masked_scores = dict(collect_rows(model.score(masked_billing, warehouse, CUTOFF)))
    assert masked_scores == pytest.approx(
        dict(zip(scored.account_id, scored[model.chance]))
    )


def test_classifier_beats_name_rule_on_holdout_set(spark, data_dir, warehouse):
    billing = read_billing(spark, str(data_dir / "sf0.01"))
    classified_df = classify_accounts(billing, warehouse, at("2025-07-01"))
    scored = classified_df.join(billing.accounts, "account_id").toArrow().to_pandas()
    holdout = scored[scored.role == "holdout"].astype({"is_internal": bool})
    assert (
        f1(holdout.is_internal, holdout.predicted_internal)
        > f1(holdout.is_internal, holdout.name_rule) + 0.1
    )
    disagreements = scored[
        (scored.role == "unreviewed") & (scored.name_rule != scored.predicted_internal)
    ]
    assert collect_column(
        warehouse.table(REVIEW_LIST_TABLE).read(), "account_id"
    ) == sorted(disagreements.account_id)


def test_classifier_learns_case_insensitive_tokens_from_training_set_only(
    spark, warehouse
):
    labeled = [
        ("QA sandbox", "2024-01-01", True),
        ("Contests Inc", None, False),
        ("Bakery", "2024-01-01", False),
    ] * 20
    holdout = [("Bakery", "2026-01-01", True)] * 99
    unlabeled = [
        ("qa SANDBOX", None, None),
        ("CONTESTS inc", None, None),
        ("bakery", None, None),
        ("", None, None),
    ]
    examples = enumerate(unlabeled + labeled + holdout)
    accounts = [
        (key, name, created_at, None, None, label)
        for key, (name, created_at, label) in examples
    ]
    scored = collect_rows(
        classify_accounts(
            make_billing(spark, [], accounts), warehouse, at("2025-07-01")
        )
    )
    assert [row[-1] for row in scored[:3]] == [True, False, False]
    assert [row[3] for row in scored[:3]] == [row[3] for row in scored[4:7]]


@pytest.mark.parametrize("verdicts", [[None], [False, False], [True], [True, False]])
def test_classifier_returns_scores_with_few_or_no_labels(spark, warehouse, verdicts):
    accounts = [
        (key, f"Name{key}", None, None, None, label)
        for key, label in enumerate(verdicts)
    ]
    scores = collect_column(
        classify_accounts(
            make_billing(spark, [], accounts), warehouse, at("2025-07-01")
        ),
        "score",
    )
    assert len(scores) == len(verdicts)
    assert all(0 <= score <= 1 for score in scores)


def score_unreviewed_accounts(spark, warehouse, labeled, names):
    accounts = [
        (key, name, None, None, None, label)
        for key, (name, label) in enumerate([*zip(names, repeat(None)), *labeled])
    ]
    scored_df = classify_accounts(
        make_billing(spark, [], accounts), warehouse, at("2025-07-01")
    )
    return [
        score
        for _, score in collect_rows(
            scored_df.where("role = 'unreviewed'"), "account_id", "score"
        )
    ]


def test_classifier_learns_from_six_examples(spark, warehouse):
    internal_score, customer_score = score_unreviewed_accounts(
        spark,
        warehouse,
        [("Sandbox", True), ("Bakery", False)] * 3,
        ["sandbox", "bakery"],
    )
    assert internal_score > 0.7 > 0.3 > customer_score


def test_classifier_learns_rare_token_in_large_vocabulary(spark, warehouse):
    vocabulary = [
        "".join(letters) for letters in islice(product("abcfghijk", repeat=6), 70_000)
    ]
    labeled = [(" ".join(tokens), False) for tokens in batched(vocabulary, 50)] * 3 + [
        ("Staging", True)
    ] * 2
    rare_score, unseen_score = score_unreviewed_accounts(
        spark, warehouse, labeled, ["staging", "unheard"]
    )
    assert rare_score > 10 * unseen_score


def test_larger_vocabulary_keeps_feature_count_fixed_and_is_still_learned(
    spark, warehouse
):
    feature_counts = []
    for vocab_size in (3000, 6000):
        vocabulary = [
            "".join(letters)
            for letters in islice(product("abcfghijk", repeat=6), vocab_size)
        ]
        labeled = [
            (" ".join(tokens), False) for tokens in batched(vocabulary, 10)
        ] * 3 + [("Staging", True)] * 2
        rare_score, repeated_score, unseen_score = score_unreviewed_accounts(
            spark, warehouse, labeled, ["staging", "STAGING staging", "new"]
        )
        assert rare_score == repeated_score > 10 * unseen_score
        feature_counts.append(
            training.load_model(warehouse, MODEL_NAME).stages[-1].numFeatures
        )
    assert feature_counts[0] == feature_counts[1]


def test_warns_when_training_does_not_converge(spark, warehouse, monkeypatch):
    monkeypatch.setattr(training, "GIVE_UP_AFTER", 1)
    with pytest.warns(training.ConvergenceWarning):
        score_unreviewed_accounts(
            spark, warehouse, [("Sandbox", True), ("Bakery", False)], []
        )


def test_winback_scores_churned_subscription_with_start_after_cutoff(spark, warehouse):
    billing = make_billing(spark, [(1, 1, 1, "cancelled", "2026-03-02", "2026-02-27")])
    assert collect_rows(
        WINBACK.backtest(billing, warehouse, CUTOFF), "account_id", "returned"
    ) == [(1, True)]


def test_clustering_recovers_customer_segments(spark):
    short_tenure = [
        (key, key, 1, "cancelled", "2024-01-01", f"2024-01-{key + 10}")
        for key in range(10)
    ]
    long_tenure = [
        (key, key, 6, "cancelled", "2020-01-01", f"2024-01-{key}")
        for key in range(10, 20)
    ]
    edge_cases = [
        (20, 20, 1, "active", "2020-01-01"),
        (21, 21, 404, "cancelled", "2024-02-01", "2024-01-01"),
    ]
    clustered_df = cluster_churned_accounts(
        make_billing(spark, short_tenure + long_tenure + edge_cases), at("2024-06-15")
    )
    members_df = clustered_df.groupBy("cluster").agg(
        F.sort_array(F.collect_list("account_id")).alias("members")
    )
    assert collect_column(members_df, "members") == [
        list(range(10)),
        list(range(10, 20)),
        [21],
    ]
    assert "long stay" in clustered_df.where("account_id = 10").first()["cluster_label"]
    assert 0.9 < clustered_df.first()["silhouette"] <= 1


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        (key, key, key % kinds + 1, "cancelled", "2024-01-01", "2024-02-01")
        for key in range(9)
    ]
    assert (
        len(
            set(
                collect_column(
                    cluster_churned_accounts(
                        make_billing(spark, rows), at("2024-06-15")
                    ),
                    "cluster",
                )
            )
        )
        == kinds
    )
