"""Tests for file sources, export lines, catalog tables and synthetic data."""

import gzip
from pathlib import Path

import pytest

from ebbtide import Warehouse, read_billing
from ebbtide.queries.imports import billing_tables_load
from ebbtide.queries.inputs import CatalogSource, TextFileSource, open_billing
from ebbtide.queries.marts import validated_marts_refresh
from ebbtide.sources.files import read_table, write_billing
from ebbtide.sources.formats import FORMATS
from ebbtide.sources.schemas import PLANS_SCHEMA, SCHEMAS, SchemaError
from ebbtide.sources.synthetic import (
    PLAN_CATALOG_ROWS,
    generate_billing,
    build_plan_catalog,
)
from tests.compare import assert_same_rows
from tests.costs import measured
from tests.rows import at, make_billing, make_df, collect_rows

# Synthetic strings chosen to exercise quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    "",
    " ",
    None,
    "NULL",
    "\\N",
    '"',
    '""',
    '\\"',
    "a,b",
    "\n",
    "\r",
    "a\r\nb\n",
    "\t#x ",
    "\0",
]
EDGE_CASE_STRINGS += ["\N{BYTE ORDER MARK}商\N{ROCKET}", 'x"\n' * 9000]
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31T23:59:59.999999",
    "2025-11-02T04:00:00.000001",
    "9999-12-31",
    None,
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_all_values(spark, strained, tmp_path, file_format):
    flags = [True, False, None]
    accounts = [
        (key, text, EDGE_CASE_TIMESTAMPS[key % 6], text, -(2**63), flags[key % 3])
        for key, text in enumerate(EDGE_CASE_STRINGS)
    ]
    plans = [
        (2**63 - 1, "Free", "annual", "0.00"),
        (2, "", "monthly", "99999999.99"),
        (3, "Bespoke", "annual"),
        (),
    ]
    billing = make_billing(strained, [], accounts, plans)
    target = Warehouse(strained, str(tmp_path), file_format)
    write_billing(make_billing(strained, [(1, 1, 1, "active", "2020-01-01")]), target)
    write_billing(billing, target)
    for name, df in read_billing(spark, str(tmp_path), file_format).tables().items():
        assert_same_rows(df, billing.tables()[name])


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        (
            "csv",
            "plan_id,plan_name,billing_cycle,price_usd\none,Starter,monthly,1.00\n",
        ),
        ("csv", "plan_id,plan_name,billing_cycle,price_usd\n1,Starter\n"),
        ("csv", "plan_name,plan_id,billing_cycle,price_usd\n1,2,monthly,1.00\n"),
        ("json", '{"plan_id": "one"}\n'),
        ("json", '{"plan_id": 1, "plan_name": "cut sho\n'),
    ],
)
def test_malformed_record_fails_the_read(spark, tmp_path, file_format, content):
    (tmp_path / f"plans.{file_format}").write_text(content)
    with pytest.raises(Exception, match=f"plans.{file_format}"):
        read_table(spark, str(tmp_path), "plans", file_format).select(
            "plan_id"
        ).collect()


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "plan_id,plan_name,billing_cycle,price_usd\n1,A,monthly,free\n"),
        ("json", '{"plan_id": 1, "price_usd": "free"}'),
    ],
)
def test_malformed_value_fails_job_even_if_column_is_unused(
    spark, tmp_path, warehouse, file_format, content
):
    write_billing(
        make_billing(spark, [(1, 1, 1, "active", "2024-01-01")]),
        Warehouse(spark, str(tmp_path), file_format),
    )
    (tmp_path / f"plans.{file_format}").write_text(content)
    plans_df = read_table(spark, str(tmp_path), "plans", file_format)
    for action in (
        plans_df.count,
        plans_df.filter("plan_id = 2").select("plan_id").collect,
    ):
        with pytest.raises(Exception, match=f"plans.{file_format}"):
            action()
    with pytest.raises(Exception, match=f"plans.{file_format}"):
        validated_marts_refresh(
            spark, TextFileSource(str(tmp_path), file_format), target=warehouse.folder
        )
    assert not Path(warehouse.folder).exists()


@pytest.mark.parametrize(
    ("table", "column", "place"),
    [
        ("subscriptions", "ended_at", 0),
        ("subscriptions", "ended_at", 2),
        ("subscriptions", "status", 1),
        ("accounts", "parent_account_id", 1),
        ("accounts", "is_internal", 1),
        ("plans", "price_usd", 1),
    ],
)
def test_column_missing_from_any_file_fails_load_before_writing(
    spark, tmp_path, warehouse, table, column, place
):
    source = Warehouse(spark, str(tmp_path / "import"))
    for name, df in (
        make_billing(spark, [(1, 1, 1, "active", "2024-01-01")]).tables().items()
    ):
        for part_index in range(3 if name == table else 1):
            source.table(f"raw_{name}").append(
                df.drop(column) if (name, part_index) == (table, place) else df
            )
    with pytest.raises(SchemaError, match=f"raw_{table}.* {column}$"):
        billing_tables_load(spark, source.folder, target=warehouse.folder)
    assert not Path(warehouse.folder).exists()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_tables_are_stored_as_plain_gzip_files(spark, tmp_path, file_format):
    billing = make_billing(
        spark, [(key, key, 1, "active", "2024-01-01") for key in range(2000)]
    )
    write_billing(billing, Warehouse(spark, str(tmp_path), file_format))
    compressed = b"".join(
        part_file.read_bytes() for part_file in tmp_path.glob("subscriptions/*/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert decompressed.count(b"active") == 2000
    assert len(compressed) < len(decompressed) / 3


def test_schema_validation_scans_no_rows_when_files_have_all_columns(
    spark, data_dir, tmp_path
):
    subscriptions_df = read_table(spark, str(data_dir / "sf0.001"), "subscriptions")
    subscriptions_df.repartition(3).write.parquet(
        str(tmp_path / "subscriptions.parquet")
    )
    with measured(spark) as metrics:
        read_table(spark, str(tmp_path), "subscriptions")
    assert metrics.matching("FileScan") == [0]


def test_error_names_the_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="plans"):
        read_billing(spark, str(tmp_path))
    build_plan_catalog(spark).drop("price_usd").write.parquet(
        str(tmp_path / "plans.parquet")
    )
    with pytest.raises(SchemaError, match="price_usd"):
        read_billing(spark, str(tmp_path))


def test_missing_optional_account_columns_are_read_as_null(spark, tmp_path):
    minimal_df = make_df(
        spark,
        "account_id int, company_name string, created_at timestamp",
        [(1, "Northwind", "2024-01-01")],
    )
    minimal_df.write.parquet(str(tmp_path / "accounts.parquet"))
    accounts_df = read_table(spark, str(tmp_path), "accounts")
    assert_same_rows(
        accounts_df,
        make_df(spark, SCHEMAS["accounts"], [(1, "Northwind", "2024-01-01")]),
    )


def test_partitioned_table_is_read_with_declared_schema(spark, tmp_path):
    build_plan_catalog(spark).write.partitionBy("plan_name").parquet(
        str(tmp_path / "plans.parquet")
    )
    plans_df = read_table(spark, str(tmp_path), "plans")
    assert plans_df.schema == PLANS_SCHEMA
    assert collect_rows(plans_df) == list(PLAN_CATALOG_ROWS)


def test_catalog_tables_are_cast_to_declared_schema(spark):
    for name, df in make_billing(spark, []).tables().items():
        df.withColumn(df.columns[0], df[0].cast("int")).createOrReplaceGlobalTempView(
            name
        )
    assert_same_rows(
        open_billing(spark, CatalogSource("global_temp")).plans,
        build_plan_catalog(spark),
    )


def test_synthetic_data_depends_only_on_seed(spark, strained):
    def generate_rows(session, seed):
        return collect_rows(
            generate_billing(session, 60, at("2026-06-15"), seed).subscriptions
        )

    assert (
        generate_rows(spark, 1) == generate_rows(strained, 1) != generate_rows(spark, 2)
    )
