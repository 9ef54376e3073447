"""Entity resolution queries that link accounts belonging to the same customer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import identity
from ebbtide.operators.monthly import company_churn
from ebbtide.operators.rechurn import summarize_rechurn_by_customer
from ebbtide.operators.similar_names import find_similar_names
from ebbtide.periods import Months
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing, open_table


def ultimate_parent_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every account with the root of its ownership hierarchy and the number of accounts in that hierarchy."""
    return identity.resolve_ultimate_parents(open_table(spark, source, "accounts"))


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into customers using the connected components of parent links and shared names."""
    return identity.build_identity_groups(open_billing(spark, source))


def customer_group_churn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn, counting all accounts of a resolved customer as one."""
    billing = open_billing(spark, source)
    companies_df = identity.build_identity_groups(billing).withColumnRenamed(
        "customer_id", "company_id"
    )
    return company_churn(billing, Months.trailing(as_of), companies_df)


def customer_group_rechurn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize first and repeat churn per resolved customer, including repeats across related accounts."""
    billing = open_billing(spark, source)
    return summarize_rechurn_by_customer(
        billing, Months.trailing(as_of), identity.build_identity_groups(billing)
    )


def returning_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find new accounts that a churned company opened under the same name."""
    return identity.find_returning_customers(open_billing(spark, source))


def similar_company_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match company names that differ by a single typo, to find customers who may have signed up again."""
    return find_similar_names(open_billing(spark, source))
