"""Streams give the same result wherever batches end and wherever the job is stopped."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from itertools import count

import pyarrow.parquet as pq
import pytest

from ebbtide import Months
from ebbtide.operators.monthly import monthly_churn
from ebbtide.queries import streams
from ebbtide.session import run_concurrently
from ebbtide.sources import tables
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.streaming.changes import ChangeIngest, ChangeWindows, SubscriptionUpsert
from ebbtide.streaming.churn import MonthlyChurn
from ebbtide.streaming.overlaps import OverlapAlerts
from ebbtide.streaming.runner import read_stream
from ebbtide.streaming.verdicts import CancellationVerdicts
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.costs import measured
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.rows import make_arrow_table, at, make_billing, make_df, collect_rows
from tests.stops import stopped_while_writing

AS_OF = at("2024-06-15")
PLAN_CHANGE_DATE = "2024-06-10"

# For each job, a table that it writes last in a batch.
LAST_WRITTEN_TABLE_BY_JOB = {
    streams.stream_change_ingest: "quarantine/subscription_changes",
    streams.stream_subscription_upsert: "subscription_state",
    streams.stream_cancellation_windows: "change_windows",
    streams.stream_cancellation_verdicts: "cancellation_verdicts",
    streams.stream_monthly_churn: "monthly_churn",
    streams.stream_overlap_alerts: "overlap_alerts",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Drop rows into a watched folder, restart a job on it, and return the job's result."""
    inbox, numbers = tmp_path / "inbox", count()
    inbox.mkdir()

    def deliver_to(job, table, *rows):
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows), inbox / f"{next(numbers)}.parquet"
        )
        return job.catch_up(read_stream(spark, str(inbox), SCHEMAS[table]))

    return deliver_to


@pytest.fixture
def billing(spark):
    return make_billing(spark, [], accounts=[(1, "Northwind")])


@pytest.mark.parametrize("query", LAST_WRITTEN_TABLE_BY_JOB)
def test_a_job_stopped_within_a_batch_loses_and_doubles_nothing(
    spark, tmp_path, warehouse, monkeypatch, query
):
    monkeypatch.setattr(tables, "PARTS_PER_LEVEL", 2)
    folder = write_tables(generate_edge_case_tables(seed=3), tmp_path / "tables")
    with stopped_while_writing(
        f"warehouse/{LAST_WRITTEN_TABLE_BY_JOB[query]}/", "batch-2"
    ):
        query(spark, folder, target=warehouse.folder)
    assert_same_rows(
        query(spark, folder, target=warehouse.folder),
        run_sql(get_reference_sql(query), folder),
    )


def test_every_job_keeps_up_while_its_source_grows_from_one_file_to_four(
    spark, tmp_path
):
    made = generate_edge_case_tables(seed=4)

    def follow(query):
        name = (
            "subscriptions"
            if query
            in (
                streams.stream_monthly_churn,
                streams.stream_overlap_alerts,
            )
            else "subscription_changes"
        )
        folder = tmp_path / query.__name__
        (folder / f"{name}.parquet").mkdir(parents=True)
        for other in {"plans", "accounts", "subscriptions"} - {name}:
            pq.write_table(
                make_arrow_table(SCHEMAS[other], made[other]),
                folder / f"{other}.parquet",
            )
        for part in range(4):
            pq.write_table(
                make_arrow_table(SCHEMAS[name], made[name][part::4]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
            assert_same_rows(
                query(spark, str(folder), target=f"{folder}-target"),
                run_sql(get_reference_sql(query), str(folder)),
            )

    run_concurrently(spark, follow, LAST_WRITTEN_TABLE_BY_JOB)


def test_a_stored_table_is_followed_across_its_folders_and_a_stopped_delivery(
    spark, warehouse
):
    source = warehouse.section("source")
    name = "subscription_changes"
    for change_id in (1, 2):
        source.table(name).append(
            make_df(
                spark,
                SCHEMAS[name],
                [
                    (
                        change_id,
                        "delete",
                        7,
                        *[None] * 5,
                        PLAN_CHANGE_DATE,
                        PLAN_CHANGE_DATE,
                    )
                ],
            )
        )
        with stopped_while_writing("inbox"):
            streams.stream_change_ingest(spark, source.folder, target=warehouse.folder)
        assert collect_rows(
            streams.stream_change_ingest(spark, source.folder, target=warehouse.folder),
            "changes",
        ) == [(change_id,)]


@pytest.mark.parametrize(
    "kind",
    [ChangeIngest, ChangeWindows, CancellationVerdicts, MonthlyChurn, OverlapAlerts],
)
def test_a_batch_costs_the_same_however_much_unrelated_history_there_is(
    spark, warehouse, monkeypatch, kind
):
    monkeypatch.setattr(tables, "PARTS_PER_LEVEL", 4)
    billing = make_billing(
        spark, [], accounts=[(key, "Northwind") for key in range(20_000)]
    )
    extras = {ChangeIngest: [], MonthlyChurn: [billing, Months.trailing(AS_OF)]}.get(
        kind, [billing]
    )
    job, batch_ids = kind(warehouse, *extras), count()

    def process(*key_ranges):
        """One cancellation per key, of an account of that id and an hour later for each."""
        times = {
            key: AS_OF + timedelta(hours=key - 19_000)
            for keys in key_ranges
            for key in keys
        }
        rows = [
            (
                key,
                "insert",
                key,
                key,
                1,
                "cancelled",
                time,
                time + timedelta(hours=1),
                time,
                time,
            )
            for key, time in times.items()
        ]
        batch = make_df(spark, SCHEMAS["subscription_changes"], rows)
        job.process(
            (
                batch.select(SCHEMAS["subscriptions"].names)
                if kind in (MonthlyChurn, OverlapAlerts)
                else batch
            ),
            next(batch_ids),
        )

    def costs_of_an_early_and_a_late_row(offset):
        with measured(spark) as costs:
            process([offset, 19_900 + offset])
        return sum(costs.matching("FileScan")), costs.file_system_calls

    process(range(1000, 1010))
    rows_at_first, calls_at_first = costs_of_an_early_and_a_late_row(0)
    for first in (2000, 7000, 12_000):
        process(range(first, first + 5000))
    rows_later, calls_later = costs_of_an_early_and_a_late_row(50)
    # At most the page at either end of a few tables, against 15,000 rows in each.
    assert rows_at_first <= rows_later < 4000
    assert calls_later <= calls_at_first + 5


def test_the_monthly_report_follows_the_months_with_or_without_new_rows(
    spark, warehouse, deliver
):
    rows = [
        (1, 1, 1, "active", "2023-01-01"),
        (2, 2, 1, "cancelled", "2024-03-15", "2024-07-20"),
        (3, 3, 1, "active", "2024-06-20"),
        (4, 2, 1, "cancelled", "2024-02-15", "2024-04-02"),
        (5, 2, 2, "active", "2024-07-20"),
    ]

    def job_in(month):
        return MonthlyChurn(
            warehouse,
            make_billing(spark, rows),
            Months.trailing(AS_OF.replace(month=month)),
        )

    deliver(job_in(6), "subscriptions", *rows[:3])
    assert_same_rows(
        job_in(7).result(),
        monthly_churn(make_billing(spark, rows[:3]), job_in(7).months),
    )
    for delivered in (4, 5):
        report = deliver(job_in(7), "subscriptions", rows[delivered - 1])
        assert_same_rows(
            report,
            monthly_churn(make_billing(spark, rows[:delivered]), job_in(7).months),
        )
    assert collect_rows(replace(job_in(7), months=None).result())[-1][:2] == (
        datetime.now(timezone.utc).date().replace(day=1),
        3,
    )


def test_open_rows_that_start_after_the_job_did_raise_their_alert(
    billing, warehouse, deliver
):
    job = OverlapAlerts(warehouse, billing, AS_OF)
    later = at("2024-08-01")
    assert deliver(
        job,
        "subscriptions",
        (1, 1, 1, "active", "2024-07-01"),
        (2, 1, 1, "active", "2024-07-02"),
    ).isEmpty()
    assert collect_rows(replace(job, as_of=None).result()) == [
        (1, 1, 2, at("2024-07-02"), None)
    ]
    assert collect_rows(replace(job, as_of=later).result()) == [
        (1, 1, 2, at("2024-07-02"), later)
    ]


def test_a_file_without_a_column_stops_a_stream(spark, billing, warehouse, tmp_path):
    rows = make_df(
        spark, SCHEMAS["subscriptions"], [(1, 1, 1, "cancelled", PLAN_CHANGE_DATE)]
    )
    rows.drop("ended_at").write.parquet(str(tmp_path / "watched"))
    with pytest.raises(Exception, match=r"lacks the column\(s\) ended_at"):
        OverlapAlerts(warehouse, billing).catch_up(
            read_stream(spark, str(tmp_path / "watched"), rows.schema)
        )


def test_a_late_successor_takes_a_churn_back(billing, warehouse, deliver):
    job = MonthlyChurn(warehouse, billing, Months.trailing(AS_OF, 1))
    assert collect_rows(
        deliver(
            job, "subscriptions", (1, 1, 1, "cancelled", "2024-01-01", PLAN_CHANGE_DATE)
        )
    )[0][1:] == (1, 1, 100.0)
    assert collect_rows(
        deliver(job, "subscriptions", (2, 1, 2, "active", PLAN_CHANGE_DATE))
    )[0][1:] == (1, 0, 0.0)


def test_the_monthly_stream_refuses_a_tolerance(billing, warehouse):
    with pytest.raises(ValueError, match="tolerance"):
        MonthlyChurn(
            warehouse,
            billing.with_rules(tolerance=timedelta(hours=1)),
            Months.trailing(AS_OF),
        )


def test_an_overlap_is_raised_by_the_batch_that_completes_it(
    billing, warehouse, deliver
):
    job = OverlapAlerts(warehouse, billing, AS_OF)
    assert deliver(
        job, "subscriptions", (2, 1, 1, "active", PLAN_CHANGE_DATE)
    ).isEmpty()
    assert collect_rows(
        deliver(job, "subscriptions", (1, 1, 1, "paused", "2020-01-01"))
    ) == [(1, 1, 2, at(PLAN_CHANGE_DATE), AS_OF)]


def test_a_verdict_turns_when_a_successor_committed_within_the_hour_arrives(
    billing, warehouse, deliver
):
    job = CancellationVerdicts(warehouse, billing)

    def verdict_after(change_id, op, status, start, end, committed):
        change = (
            change_id,
            op,
            change_id,
            1,
            1,
            status,
            start,
            end,
            committed,
            "2024-07-01",
        )
        return collect_rows(
            deliver(job, "subscription_changes", change), "verdict", "successor_id"
        )

    assert verdict_after(
        1,
        "update",
        "cancelled",
        "2024-01-01",
        PLAN_CHANGE_DATE,
        f"{PLAN_CHANGE_DATE}T12:00",
    ) == [("churn", None)]
    assert verdict_after(
        5, "insert", "active", PLAN_CHANGE_DATE, None, f"{PLAN_CHANGE_DATE}T11:00"
    ) == [("plan_change", 5)]
    assert verdict_after(
        3, "insert", "active", PLAN_CHANGE_DATE, None, f"{PLAN_CHANGE_DATE}T13:00"
    ) == [("plan_change", 5)]
    assert verdict_after(
        9,
        "insert",
        "active",
        PLAN_CHANGE_DATE,
        None,
        f"{PLAN_CHANGE_DATE}T13:00:00.000001",
    ) == [("plan_change", 5)]


def test_a_late_change_does_not_revive_a_deleted_row(warehouse, deliver):
    job = SubscriptionUpsert(warehouse)
    deliver(
        job,
        "subscription_changes",
        (
            2,
            "delete",
            7,
            1,
            1,
            "active",
            PLAN_CHANGE_DATE,
            None,
            PLAN_CHANGE_DATE,
            PLAN_CHANGE_DATE,
        ),
    )
    state = deliver(
        job,
        "subscription_changes",
        (
            1,
            "insert",
            7,
            1,
            1,
            "active",
            PLAN_CHANGE_DATE,
            None,
            PLAN_CHANGE_DATE,
            "2024-07-01",
        ),
    )
    assert collect_rows(state) == [
        (7, None, None, None, None, None, True, 2, at(PLAN_CHANGE_DATE))
    ]


def test_a_job_can_keep_following_a_folder(spark, tmp_path, warehouse):
    job = ChangeIngest(warehouse)
    schema = SCHEMAS["subscription_changes"]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    change = make_arrow_table(
        schema,
        [
            (
                1,
                "delete",
                7,
                None,
                None,
                None,
                None,
                None,
                PLAN_CHANGE_DATE,
                PLAN_CHANGE_DATE,
            )
        ],
    )
    running = job.start(
        read_stream(spark, str(inbox), schema), interval="100 milliseconds"
    )
    try:
        for name in ("first.parquet", "again.parquet"):
            pq.write_table(change, tmp_path / name)
            (inbox / name).hardlink_to(tmp_path / name)
            running.processAllAvailable()
    finally:
        running.stop()
    assert collect_rows(job.result(), "outcome", "changes") == [("delete", 1)]
