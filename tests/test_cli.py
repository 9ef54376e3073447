"""End-to-end CLI tests, from seeding a source directory to running reports on it."""

import json

import pytest

from ebbtide import Warehouse, read_billing
from ebbtide.cli import CANNOT_RUN, SUCCESS, TESTS_FAILED, main
from ebbtide.sources.files import write_billing

AS_OF_ARGS = ["--as-of", "2026-06-15T12:00"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("seeded"))
    assert main(["seed", "--target", source_dir, *AS_OF_ARGS]) == SUCCESS
    return ["--source", source_dir]


def test_list_prints_query_names_and_descriptions(capsys):
    assert main(["list"]) == SUCCESS
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["orphan_accounts"]
        == "Customer accounts that have never had a subscription."
    )


def test_run_writes_report(source, tmp_path):
    output_args = ["--output", str(tmp_path / "report"), "--format", "json"]
    assert (
        main(
            [
                "run",
                "monthly_churn",
                *source,
                *AS_OF_ARGS,
                "--months",
                "2",
                *output_args,
            ]
        )
        == SUCCESS
    )
    rows = [
        json.loads(line)
        for part_file in (tmp_path / "report").glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert [row["cohort_month"] for row in rows] == ["2026-05-01", "2026-06-01"]


def test_sql_can_query_clean_subscriptions_view(source, capsys):
    assert (
        main(
            [
                "sql",
                "SELECT count_if(is_plan_change_end) AS n FROM v_subscriptions_clean",
                *source,
            ]
        )
        == SUCCESS
    )
    assert "|30 |" in capsys.readouterr().out


def test_sql_can_query_published_mart_with_only_target(source, tmp_path, capsys):
    target_args = ["--target", str(tmp_path)]
    assert (
        main(
            [
                "run",
                "mart_monthly_churn",
                *source,
                *target_args,
                *AS_OF_ARGS,
                "--show",
                "0",
            ]
        )
        == SUCCESS
    )
    assert (
        main(["sql", "SELECT count(*) AS n FROM mart_monthly_churn", *target_args])
        == SUCCESS
    )
    assert "|12 |" in capsys.readouterr().out
    assert main(["sql", "SELECT * FROM mart_churn_by_plan", *target_args]) == CANNOT_RUN
    assert "`mart_churn_by_plan` cannot be found" in capsys.readouterr().err


def test_run_output_is_identical_across_source_kinds(spark, source, tmp_path, capsys):
    billing = read_billing(spark, source[1])
    write_billing(billing, Warehouse(spark, str(tmp_path), "csv"))
    for name, df in billing.tables().items():
        df.createOrReplaceGlobalTempView(name)
    reports = set()
    for kind, location in [
        ("parquet", source[1]),
        ("csv", str(tmp_path)),
        ("catalog", "global_temp"),
    ]:
        assert (
            main(
                [
                    "run",
                    "churn_by_plan",
                    "--source-kind",
                    kind,
                    "--source",
                    location,
                    *AS_OF_ARGS,
                ]
            )
            == SUCCESS
        )
        reports.add(capsys.readouterr().out)
    assert len(reports) == 1 and "Starter" in reports.pop()


@pytest.mark.parametrize(
    ("as_of", "status"), [("2026-06-15", SUCCESS), ("2020-01-01", TESTS_FAILED)]
)
def test_exit_code_reflects_data_test_results(source, tmp_path, as_of, status):
    assert (
        main(["test", *source, "--target", str(tmp_path), "--as-of", as_of]) == status
    )


def test_user_errors_print_message_instead_of_stack_trace(source, tmp_path, capsys):
    assert main(["run", "orphan_accounts", *source, "--months", "3"]) == CANNOT_RUN
    assert main(["run", "orphan_accounts", "--source", str(tmp_path)]) == CANNOT_RUN
    stderr = capsys.readouterr().err
    assert "takes no --months" in stderr
    assert "holds no table 'plans'" in stderr
