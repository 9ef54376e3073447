"""Churn and win-back prediction over a three-month horizon.

Each model is trained on customer features from three months before its cutoff and on labels observed
up to the cutoff, so it uses only outcomes that were complete by then.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.models.features import build_account_profiles, snapshot_before
from ebbtide.models.training import (
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from ebbtide.operators.staging import churn_instants
from ebbtide.periods import Months
from ebbtide.sources.tables import Warehouse

HORIZON_MONTHS = 3

# Features are hashed, so the model's size does not depend on the number of plans.
NUM_HASHED_FEATURES = 1 << 10
# Strong enough to avoid overfitting to plans with only a few dozen customers.
L2_PENALTY = 20.0


@dataclass(frozen=True)
class OutcomeModel:
    """A logistic regression that predicts a binary account outcome within `HORIZON_MONTHS`.

    Attributes:
        name: The name under which the model is saved.
        outcome: The name of the boolean label column.
        chance: The name of the predicted probability column.
        is_eligible: Returns the filter that selects eligible rows from `build_account_profiles`.
        events: Returns the outcome events in the given months, with their `account_id`.
        measures: The profile columns to log-transform and use as features, in addition to the latest plan.
    """

    name: str
    outcome: str
    chance: str
    is_eligible: Callable[[], Column]
    events: Callable[[Billing, Months], DataFrame]
    measures: Sequence[str]

    def train(self, billing: Billing, target: Warehouse, cutoff: date) -> None:
        """Train on data from before the month of `cutoff`, and save the model in `target`."""
        prediction_months = _horizon_months(cutoff)
        label_months = _horizon_months(
            prediction_months.start_of(-HORIZON_MONTHS).date()
        )
        examples = self._with_outcome(
            snapshot_before(billing, prediction_months.start), label_months
        ).withColumnRenamed(self.outcome, "label")
        input_cols = ["latest_plan", *self.measures]
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
        )
        save_model(fit_classifier(examples, hasher, L2_PENALTY), target, self.name)

    def score(self, billing: Billing, target: Warehouse, cutoff: date) -> DataFrame:
        """Apply the saved model to each account that is eligible at the start of the month of `cutoff`."""
        scored = with_probability(
            load_model(target, self.name),
            self._features(billing, _horizon_months(cutoff)),
            self.chance,
        )
        return scored.select("account_id", self.chance)

    def backtest(self, billing: Billing, target: Warehouse, cutoff: date) -> DataFrame:
        """Train and score at a past `cutoff`, and join each prediction to the actual outcome."""
        self.train(billing, target, cutoff)
        scored = self._with_outcome(
            billing, _horizon_months(cutoff), self.score(billing, target, cutoff)
        )
        return scored.select("account_id", self.outcome, self.chance)

    def _features(self, billing: Billing, months: Months) -> DataFrame:
        eligible = build_account_profiles(billing, months.start).filter(
            self.is_eligible()
        )
        return eligible.select(
            "account_id",
            "latest_plan",
            *(F.log1p(name).alias(name) for name in self.measures)
        )

    def _with_outcome(
        self, billing: Billing, months: Months, accounts: DataFrame | None = None
    ) -> DataFrame:
        accounts = self._features(billing, months) if accounts is None else accounts
        positive_labels = (
            self.events(billing, months)
            .select("account_id", F.lit(True).alias(self.outcome))
            .distinct()
        )
        return accounts.join(positive_labels, "account_id", "left").fillna(
            False, [self.outcome]
        )


def _horizon_months(cutoff: date) -> Months:
    return Months(cutoff.replace(day=1), HORIZON_MONTHS)


CHURN_RISK = OutcomeModel(
    name="churn_risk_model",
    outcome="churned",
    chance="risk",
    is_eligible=lambda: F.col("active_seats") > 0,
    events=churn_instants,
    measures=(
        "active_seats",
        "monthly_seats",
        "days_since_first_start",
        "days_since_latest_start",
        "churn_rows",
        "plan_changes",
    ),
)

WINBACK = OutcomeModel(
    name="winback_model",
    outcome="returned",
    chance="propensity",
    is_eligible=lambda: F.col("is_lost") & (F.col("churn_rows") > 0),
    events=lambda billing, months: billing.subscriptions.filter(
        months.contain("started_at")
    ),
    measures=("days_since_churn", "churn_rows", "subscription_rows"),
)
