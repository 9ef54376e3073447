"""Subscription churn analytics on Spark that distinguish customer churn from plan changes."""

from ebbtide.billing import Billing, ChurnRules
from ebbtide.periods import Days, Months
from ebbtide.session import build_session
from ebbtide.sources.files import read_billing
from ebbtide.sources.tables import Warehouse

__all__ = [
    "Billing",
    "ChurnRules",
    "Days",
    "Months",
    "Warehouse",
    "build_session",
    "read_billing",
]
