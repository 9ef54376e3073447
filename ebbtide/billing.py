"""The three billing tables and the business rules used to compute churn from them."""

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

# Values allowed by the billing schema.
STATUSES = ("active", "cancelled", "paused")
BILLING_CYCLES = ("monthly", "annual")
SIGNUP_TIERS = ("starter", "growth", "enterprise")

# Company name substrings that identify internal accounts.
INTERNAL_NAME_PARTS = ("test", "demo")
STRICT_INTERNAL_NAME_PARTS = ("test", "demo", "qa", "sandbox", "internal")

# Billing tables in foreign key dependency order, referenced tables first.
BILLING_TABLES = ("plans", "accounts", "subscriptions")


@dataclass(frozen=True)
class ChurnRules:
    """Business rules shared by all metrics. The defaults reproduce the published figures.

    Attributes:
        internal_name_parts: Exclude accounts whose name contains any of these substrings.
        use_internal_flag: Also exclude accounts that staff flagged as `is_internal`.
        tolerance: Maximum gap between a subscription's end and its successor's start to count as a plan change.
        include_paused: Count paused subscriptions as keeping an account active.
    """

    internal_name_parts: tuple[str, ...] = INTERNAL_NAME_PARTS
    use_internal_flag: bool = False
    tolerance: timedelta = timedelta(0)
    include_paused: bool = False

    def __post_init__(self) -> None:
        if self.tolerance < timedelta(0):
            raise ValueError("tolerance must not be negative")


class StagedBilling(NamedTuple):
    """Intermediate DataFrames derived from the billing tables and shared by most reports."""

    customer_ids: DataFrame
    endings: DataFrame


@dataclass(frozen=True)
class Billing:
    """Input to every report: the billing tables, the churn rules and optional `staged` intermediate results."""

    plans: DataFrame
    accounts: DataFrame
    subscriptions: DataFrame
    rules: ChurnRules = ChurnRules()
    staged: StagedBilling | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Return the three billing tables keyed by name."""
        return {name: getattr(self, name) for name in BILLING_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Billing":
        """Return a copy with the given tables replaced and staged results cleared."""
        return replace(self, staged=None, **tables)

    def with_rules(self, **rules: object) -> "Billing":
        """Return a copy with the given rules overridden and staged results cleared."""
        return replace(self, staged=None, rules=replace(self.rules, **rules))
