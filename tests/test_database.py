"""Tests for JDBC reads, using the embedded Derby database bundled with Spark. It runs in memory, without a server."""

import uuid

import pytest
from pyspark.sql import functions as F
from ebbtide.sources.database import Database, DatabaseError
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    PLANS_SCHEMA,
    SUBSCRIPTIONS_SCHEMA,
    SchemaError,
)
from tests.rows import make_billing, collect_column

# Fake credentials for testing.
CREDENTIALS_ENV = {"DB_USER": "analyst", "DB_PASSWORD": "not-a-real-secret"}


@pytest.fixture(scope="module")
def billing(strained):
    keys = [-(2**63), *range(398), 2**63 - 1]
    subscriptions = [
        (key, 1, 1, "active", "2025-11-02T04:00:00.000001", None) for key in keys
    ]
    accounts = [
        (1, " Pädded\n", "2025-03-09T05:30", ""),
        (2, "x" * 40_000, None, None, 1, True),
    ]
    return make_billing(strained, subscriptions, accounts, plans=[])


@pytest.fixture(scope="module")
def database(spark, billing, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name, df in billing.tables().items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(f"{url};create=true", name)
    return Database(url, connections=4)


def test_read_billing_blocks_concurrent_writes_between_table_reads(
    spark, database, monkeypatch
):
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        database.url
    ).createStatement()
    statement.execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '0')"
    )
    update_sql = "UPDATE subscriptions SET plan_id = plan_id WHERE subscription_id = 1"
    original_read_table = Database.read_table

    def assert_locked_then_read(*args):
        with pytest.raises(Exception, match="lock could not be obtained"):
            statement.executeUpdate(update_sql)
        return original_read_table(*args)

    monkeypatch.setattr(Database, "read_table", assert_locked_then_read)
    assert database.read_billing(spark).subscriptions.count() == 400
    assert statement.executeUpdate(update_sql) == 1


def test_partitions_are_balanced_despite_key_gaps(spark, database):
    df = database.read_table(
        spark, "subscriptions", SUBSCRIPTIONS_SCHEMA, key="subscription_id"
    )
    assert collect_column(
        df.groupBy(F.spark_partition_id()).count(), "count"
    ) == pytest.approx([100] * 4, abs=2)


def test_read_query_enforces_schema(spark, database):
    df = database.read_query(
        spark,
        "SELECT * FROM accounts WHERE is_internal",
        ACCOUNTS_SCHEMA,
        key="account_id",
    )
    assert collect_column(df, "account_id") == [2]
    with pytest.raises(SchemaError, match="price_usd"):
        database.read_query(
            spark, "SELECT plan_id, plan_name, billing_cycle FROM plans", PLANS_SCHEMA
        )


def test_reads_connection_settings_from_environment():
    database = Database.from_environment(
        {"DB_HOST": "db.example.org", "DB_NAME": "billing", **CREDENTIALS_ENV}
    )
    assert database.url == "jdbc:postgresql://db.example.org:5432/billing"
    assert database.properties == {
        "user": CREDENTIALS_ENV["DB_USER"],
        "password": CREDENTIALS_ENV["DB_PASSWORD"],
    }
    with pytest.raises(DatabaseError, match="DB_URL"):
        Database.from_environment({})
