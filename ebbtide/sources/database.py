"""JDBC source for the billing database, with reads partitioned by key range."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.billing import BILLING_TABLES, Billing
from ebbtide.session import materialize
from ebbtide.sources.schemas import (
    CONSTRAINTS,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    conform_to_schema,
)

DEFAULT_CONNECTIONS = 8
FETCH_SIZE = 10_000
REPEATABLE_READ = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY"


class DatabaseError(RuntimeError):
    """The database is unreachable or rejected a read."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and password are redacted from error messages.

    Attributes:
        url: The JDBC URL.
        properties: JDBC properties such as `user` and `password`.
        connections: The maximum number of concurrent connections per table read.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, url: str | None = None
    ) -> "Database":
        """Build connection settings using the credentials in `DB_USER` and `DB_PASSWORD`.

        `url` defaults to `DB_URL`, then to a PostgreSQL URL built from `DB_HOST`, `DB_PORT` and `DB_NAME`.
        """
        url = url or environment.get("DB_URL")
        if not url:
            if "DB_NAME" not in environment:
                raise DatabaseError(
                    "Set DB_URL, or DB_NAME with DB_HOST and DB_PORT, to name the billing database"
                )
            address = f"{environment.get('DB_HOST', 'localhost')}:{environment.get('DB_PORT', '5432')}"
            url = f"jdbc:postgresql://{address}/{environment['DB_NAME']}"
        credentials = {
            "user": environment.get("DB_USER"),
            "password": environment.get("DB_PASSWORD"),
        }
        return cls(
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        key: str | None = None,
    ) -> DataFrame:
        """Read a table and conform it to `schema`. An integer `key` column enables a balanced, partitioned read."""
        df = self._open(
            spark, table, self._key_ranges(spark, table, key) if key else None
        )
        return conform_to_schema(df, schema, table, OPTIONAL_COLUMNS.get(table, ()))

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        schema: StructType,
        key: str | None = None,
    ) -> DataFrame:
        """Push a SELECT statement down to the database and read its result as in `read_table`."""
        return self.read_table(spark, f"({query}) query_result", schema, key)

    def read_billing(self, spark: SparkSession) -> Billing:
        """Snapshot the three billing tables as of the start of this call and materialize them to shared storage.

        A plan change writes two rows in one transaction, and reading only one of them would report false churn.

        Raises:
            DatabaseError: A table cannot be read, or a consistent snapshot of all three cannot be maintained.
        """
        with self._one_state(spark) as snapshot_db:
            tables = [
                snapshot_db.read_table(
                    spark, name, SCHEMAS[name], CONSTRAINTS[name].key
                )
                for name in BILLING_TABLES
            ]
            return Billing(*map(materialize, tables))

    @contextmanager
    def _one_state(self, spark: SparkSession) -> Iterator["Database"]:
        """Yield settings that give all connections the same consistent snapshot.

        On PostgreSQL, one open transaction exports its snapshot to the other connections without blocking writers.
        On other databases, that transaction holds share locks, which do block writers.
        """
        with self._failing_as("one state of the tables"), closing(
            self._connect(spark)
        ) as connection:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            try:
                if self.url.startswith("jdbc:postgresql:"):
                    statement.execute(REPEATABLE_READ)
                    result_set = statement.executeQuery("SELECT pg_export_snapshot()")
                    result_set.next()
                    import_snapshot_sql = f"{REPEATABLE_READ}; SET TRANSACTION SNAPSHOT '{result_set.getString(1)}'"
                    yield replace(
                        self,
                        properties={
                            **self.properties,
                            "sessionInitStatement": import_snapshot_sql,
                        },
                    )
                else:
                    for name in BILLING_TABLES:
                        statement.execute(f"LOCK TABLE {name} IN SHARE MODE")
                    yield self
            finally:
                # The rollback also raises if the connection, and therefore the snapshot, was lost during the read.
                connection.rollback()

    def _connect(self, spark: SparkSession) -> JavaObject:
        """Open a connection through Spark's connection factory so that it uses the same JDBC driver jars."""
        parameters = spark._jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": BILLING_TABLES[0]}
        )
        sql = spark._jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(parameters)
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _key_ranges(
        self, spark: SparkSession, table: str, key: str
    ) -> list[str] | None:
        """Return predicates that split the table into partitions of roughly equal size.

        A uniform stride from the minimum to the maximum key is prone to skew: a few very large IDs put all other
        rows in the first partition. Instead, an initial scan of the key column finds quantiles to use as boundaries.
        """
        if self.connections == 1:
            return None
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) extremes"
        min_key, max_key = self._open(spark, bounds_query).first()
        if min_key is None:
            return None
        fractions = [i / self.connections for i in range(1, self.connections)]
        uniform_predicates = _build_partition_predicates(
            key,
            [
                int(min_key) + int(int(max_key - min_key) * fraction)
                for fraction in fractions
            ],
        )
        keys_df = self._open(spark, table, uniform_predicates)
        return _build_partition_predicates(
            key,
            keys_df.agg(
                F.percentile_approx(F.col(key).cast("long"), fractions)
            ).first()[0]
            or [int(min_key)],
        )

    def _open(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": str(FETCH_SIZE), **self.properties}
        with self._failing_as(table):
            return spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            )

    @contextmanager
    def _failing_as(self, resource: str) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            reason = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else str(error)
            )
            raise DatabaseError(
                f"Could not read {resource} from the billing database: {self._redact(reason)}"
            ) from None

    def _redact(self, message: str) -> str:
        url_passwords = re.findall(r"(?i)password=([^&;]+)", self.url)
        for secret in filter(
            None, [self.url, self.properties.get("password"), *url_passwords]
        ):
            message = message.replace(secret, "***")
        return message


def _build_partition_predicates(key: str, boundaries: list[int]) -> list[str]:
    """Build non-overlapping range predicates that cover every key, including null."""
    boundaries = sorted(set(boundaries))
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]
