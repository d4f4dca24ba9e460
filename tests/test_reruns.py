"""Tests for rerunning jobs against the same output directory after new input arrives."""

from datetime import date, datetime
from pathlib import Path

import pytest
from stubline.loads import appends, guarded, removals, retries
from stubline.loads.gates import constraint_gate
from stubline.loads.journal import Journal, RuleConflictError
from stubline.loads.refresh import refresh_performer_tickets
from stubline.plans.performers import performer_ticket_counts
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import Warehouse, WorkingCopy
from tests import made_up as codes
from tests.made_up import request
from tests.support import rows, write_rows

pytestmark = pytest.mark.parallel

BOOKING = {"event_name": "Show", "performer_name": "Act", "stage_name": "Main"}


def append_late_records(source: str, table: str, *records) -> None:
    table_dir = Path(source, f"{table}.parquet")
    write_rows(
        table_dir / f"late-{len(list(table_dir.iterdir()))}.parquet",
        table,
        list(records),
    )


def working_copy(spark, source: str, out: str) -> WorkingCopy:
    return WorkingCopy(Extracts(spark, source), out)


def test_refresh_counts_each_ticket_once_regardless_of_year(spark, database, out):
    source = database(
        performer=[(1,)],
        live_event=[(1,)],
        performance=[(1, 1, 1)],
        event_seller=[(1, None, 1)],
        ticket=[(year, None, 1, datetime(year, 6, 1)) for year in (2023, 2024, 2025)],
    )
    for ticket_id, year in [
        (3000, 2024),
        (3001, 2024),
        (None, 2025),
        (7, 2025),
        (3002, 2020),
    ]:
        if ticket_id:
            append_late_records(
                source, "ticket", (ticket_id, None, 1, datetime(2024, 1, 1))
            )
        report_df = refresh_performer_tickets(spark, source, out, year=year)
        expected_df = performer_ticket_counts(spark, source)
        assert rows(report_df, "num_of_ticket") == rows(expected_df, "num_of_ticket")
    assert rows(report_df) == [(1, 1, 7, "updated")]
    modes = [c.mode for c in Warehouse(spark, out).table("performer_tickets").commits()]
    assert modes == ["upsert"] * 4 + ["replace", "upsert"]


def test_late_arriving_requests_do_not_change_batch_outcome(spark, database, out):
    source = database(
        live_event=[(1, "Show")],
        performer=[(1, None, "Act")],
        load_request=[
            request(1, "performance", 1),
            request(2, "performance", 2, **BOOKING),
        ],
    )
    appends.load_batches_all_or_nothing(spark, source, out)
    valid = [
        request(n, "performance", batch, **BOOKING)
        for n, batch in [(3, 1), (4, 2), (5, 3)]
    ]
    append_late_records(source, "load_request", *valid, request(6, "performance", 2))
    assert rows(appends.load_batches_all_or_nothing(spark, source, out)) == [
        (1, 2, 1, 1, False, 0),
        (2, 1, 0, None, True, 1),
        (3, 1, 0, None, True, 1),
    ]
    assert rows(
        Journal(working_copy(spark, source, out)).rejects(), "request_id", "reason"
    ) == [
        (1, "missing_event"),
        (3, "batch_refused"),
        (4, "batch_closed"),
        (6, "batch_closed"),
    ]


def test_load_raises_if_requests_were_processed_by_another_rule(spark, database, out):
    source = database(load_request=[request(1, "performance", **BOOKING)])
    appends.load_performances(spark, source, out)
    for job in (guarded.guarded_performance_load, appends.load_batches_all_or_nothing):
        with pytest.raises(RuleConflictError, match="decided by the rule performances"):
            job(spark, source, out)


def test_gate_validates_new_batches_and_as_of_dates(
    spark, database, out, crash_while_writing
):
    source = database(
        patron=[(1, None, None, date(2010, 1, 1))],
        load_request=[
            request(1, "order", 1, cust_id=1, fee_id=codes.VIP),
            request(2, "order", 2),
        ],
    )
    with crash_while_writing(f"{out}/stored", "ticket_order"):
        constraint_gate(spark, source, out)
    append_late_records(
        source, "load_request", request(0, "order", 3, fee_id=codes.GENERAL)
    )
    for as_of, first_accepted in [(None, False), (date(2031, 1, 1), True)]:
        result_df = constraint_gate(spark, source, out, as_of=as_of).filter(
            "baseline = 'stored'"
        )
        assert rows(result_df, "batch_id", "accepted") == [
            (1, first_accepted),
            (2, True),
            (3, True),
        ]
    tables = working_copy(spark, source, f"{out}/stored")
    orders = rows(tables["ticket_order"], "fee_id", "order_id")
    assert [fee for fee, _ in orders] == [None, codes.VIP, codes.GENERAL]
    assert len({order_id for _, order_id in orders}) == 3


def test_retry_loads_rejected_request_once_after_performer_is_added(
    spark, database, out, crash_while_writing
):
    source = database(
        live_event=[(1, "Show")],
        load_request=[
            request(1, "performance", **BOOKING),
            request(2, "performance", **{**BOOKING, "stage_name": "Roof"}),
            request(3, "performer", performer_type_name="Singer", performer_name="Act"),
        ],
    )
    appends.load_performances(spark, source, out)
    appends.load_performers(spark, source, out)
    with crash_while_writing(out, "performance"):
        retries.retry_open_rejects(spark, source, out)
    assert rows(retries.retry_open_rejects(spark, source, out)) == [
        (1, "performance", "missing_performer", None, 1),
        (2, "performance", "missing_performer", "missing_stage", None),
    ]
    tables = working_copy(spark, source, out)
    assert rows(tables["performance"]) == [(1, 1, 1, codes.MAIN_STAGE, None, None)]
    assert rows(Journal(tables).rejects(), "stage_name", "reason") == [
        ("Roof", "missing_stage")
    ]


def test_order_is_archived_with_its_last_ticket(spark, database, out):
    source = database(
        live_event=[
            (year, None, date(year, 1, 1), date(year, 1, 2)) for year in (2008, 2012)
        ],
        event_seller=[(1, None, 2008), (2, None, 2012)],
        ticket_order=[(1,), (2,), (3,)],
        ticket=[(1, 1, 1), (2, 2, 1), (3, 2, 2)],
        incident_log=[(1, None, 1), (1, None, 1), (1, None, None)],
    )
    tables = working_copy(spark, source, out)
    first_run_df = removals.archive_past_events(spark, tables)
    assert rows(
        first_run_df.filter("table_name IN ('ticket_order', 'incident_log')")
    ) == [
        ("incident_log", None, 1, 1, 1),
        ("incident_log", 2008, 2, 1, 1),
        ("ticket_order", None, 2, 2, 3),
        ("ticket_order", 2008, 1, 1, 1),
    ]
    removals.archive_past_events(spark, tables, cutoff=date(2015, 1, 1))
    partition_df = spark.read.parquet(f"{out}/archive/ticket_order/*/archive_year=2012")
    assert (
        rows(partition_df, "order_id"),
        rows(tables["ticket_order"], "order_id"),
    ) == ([(2,)], [(3,)])


def test_quarantine_removes_violations_without_orphaning_rows(spark, database, out):
    source = database(
        patron=[(1, None, None, date(2007, 3, 1)), (2, None, None, date(2007, 2, 28))],
        ticket_order=[(1, 1, codes.VIP), (2, 2, codes.VVIP), (3, 2, codes.GENERAL)],
        ticket=[(1, 1), (2, 2), (3, 3)],
        incident_log=[(1, None, 1), (1, None, 1), (2, None, 3)],
    )
    assert rows(removals.quarantine_age_violations(spark, source, out)) == [
        ("patron", 1, 1, "under_18", 2),
        ("ticket", 1, 1, "under_18", 2),
        ("ticket", 2, 2, "vip_under_21", 0),
        ("ticket_order", 1, 1, "under_18", 2),
        ("ticket_order", 2, 2, "vip_under_21", 0),
    ]
    tables = working_copy(spark, source, out)
    assert [
        rows(tables[name])[0][0] for name in ("patron", "ticket_order", "ticket")
    ] == [2, 3, 3]
    assert rows(tables["incident_log"], "incident_id", "ticket_id") == [
        (1, None),
        (1, None),
        (2, 3),
    ]
