"""Test that streams match batch results after each micro-batch, despite reordering or crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from stubline.catalog import get_reference_sql
from stubline.loads.appends import load_event_sellers
from stubline.loads.journal import Journal
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import Warehouse, WorkingCopy
from stubline.streaming import orders, tickets
from stubline.streaming.feed import Backfill, Inbox
from stubline.streaming.incidents import stream_incident_windows
from stubline.streaming.listings import stream_load_event_sellers
from tests import made_up as codes
from tests.made_up import generate_dirty_tables
from tests.support import assert_matches_sql, connect_duckdb, rows, write_rows

pytestmark = pytest.mark.parallel

NOON = datetime(2024, 5, 1, 12)


def write_to_inbox(inbox: Inbox, name: str, **records_by_table: list) -> None:
    for table, records in records_by_table.items():
        write_rows(
            Path(inbox.path, f"{table}.parquet", f"{name}.parquet"), table, records
        )


@pytest.mark.parametrize(
    ("job", "streamed", "last_written"),
    [
        (tickets.stream_event_vip_tickets, ["ticket"], "event_tickets"),
        (tickets.stream_performer_leaderboard, ["ticket"], "leaderboard"),
        (tickets.stream_attendance_alerts, ["ticket"], "attendance_alert"),
        (tickets.stream_barred_sellers, ["ticket"], "barred_seller"),
        (stream_incident_windows, ["incident_log"], "incident_sighting"),
        (orders.stream_order_fulfilment, ["ticket_order", "ticket"], "waiting_ticket"),
        (orders.stream_order_sessions, ["ticket_order"], "order_session"),
    ],
)
def test_stream_matches_reference_sql_with_out_of_order_data_and_crash(
    spark, database, out, crash_while_writing, job, streamed, last_written
):
    inbox = Inbox(f"{out}-arrivals")
    tables = generate_dirty_tables(seed=3)
    for table in streamed:
        random.Random(3).shuffle(tables[table])
    ingested = {table: [] for table in streamed}
    static_source = database(**{**tables, **ingested})
    for batch_id in range(3):
        batch = {table: tables[table][batch_id::3] for table in streamed}
        write_to_inbox(inbox, str(batch_id), **batch)
        if batch_id == 1:
            with crash_while_writing(out, last_written):
                job(spark, static_source, out, feed=inbox)
        ingested = {table: ingested[table] + batch[table] for table in streamed}
        result_df = job(spark, static_source, out, feed=inbox)
        assert_matches_sql(
            result_df, database(**{**tables, **ingested}), get_reference_sql(job)
        )


def test_late_order_merges_two_sessions(spark, database, out):
    inbox = Inbox(f"{out}-arrivals")

    def time_at(minutes: int) -> datetime:
        return NOON + timedelta(minutes=minutes)

    source = database()
    write_to_inbox(
        inbox,
        "first",
        ticket_order=[(1, 7, codes.VIP, time_at(0)), (2, 7, None, time_at(60))],
    )
    assert orders.stream_order_sessions(spark, source, out, feed=inbox).count() == 2
    write_to_inbox(inbox, "late", ticket_order=[(3, 7, codes.VVIP, time_at(30))])
    sessions_df = orders.stream_order_sessions(spark, source, out, feed=inbox)
    assert rows(sessions_df) == [(7, time_at(0), time_at(60), 3, 2)]


def test_sessions_merge_across_day_boundaries(spark, database, out):
    inbox = Inbox(f"{out}-arrivals")
    source = database()
    order_rows = [(n, 7, None, NOON + timedelta(minutes=30 * n)) for n in range(200)]
    write_to_inbox(inbox, "first", ticket_order=order_rows[:120] + order_rows[121:])
    assert orders.stream_order_sessions(spark, source, out, feed=inbox).count() == 2
    write_to_inbox(inbox, "at midnight", ticket_order=[order_rows[120]])
    sessions_df = orders.stream_order_sessions(spark, source, out, feed=inbox)
    assert rows(sessions_df) == [(7, NOON, order_rows[-1][3], 200, 0)]


def test_isolated_orders_skip_session_merge(spark, database, out, writes):
    inbox = Inbox(f"{out}-arrivals")
    captured_writes = writes(spark)
    order_rows = [(n, n % 5, None, NOON + timedelta(days=n)) for n in range(50)]
    write_to_inbox(
        inbox,
        "all",
        ticket_order=[*order_rows, (50, 0, None, NOON + timedelta(minutes=30))],
    )
    assert (
        orders.stream_order_sessions(spark, database(), out, feed=inbox).count() == 50
    )
    assert [write.rows for write in captured_writes if write.rows] == [51, 2, 50]


def reference_sessions(order_rows: list[tuple], gap_minutes: int) -> list[tuple]:
    valid = [
        (patron, ts, fee == codes.VIP)
        for _, patron, fee, ts in order_rows
        if patron and ts
    ]
    sessions = []
    for patron, ts, is_vip in sorted(valid):
        if (
            sessions
            and sessions[-1][0] == patron
            and ts - sessions[-1][2] <= timedelta(minutes=gap_minutes)
        ):
            _, start_ts, _, order_count, vip_count = sessions.pop()
        else:
            start_ts, order_count, vip_count = ts, 0, 0
        sessions.append((patron, start_ts, ts, order_count + 1, vip_count + is_vip))
    return sessions


@pytest.mark.parametrize("gap", [30, 500, 2000])
def test_sessions_around_midnight_handle_nulls_duplicates_and_empty_batch(
    spark, database, out, gap
):
    inbox = Inbox(f"{out}-arrivals")
    source = database()
    rng = random.Random(gap)
    timestamps = [
        None,
        *(NOON + timedelta(hours=12, minutes=n * gap / 2) for n in range(-12, 12)),
    ]
    column_choices = (
        [None, 1, 2],
        [None, *range(1, 30)],
        [None, codes.VIP],
        timestamps,
    )
    order_rows = []
    for batch_id, batch_size in enumerate([150, 0, 100, 100]):
        batch = [tuple(map(rng.choice, column_choices)) for _ in range(batch_size)]
        write_to_inbox(inbox, str(batch_id), ticket_order=batch)
        order_rows += batch
        sessions_df = orders.stream_order_sessions(
            spark, source, out, feed=inbox, gap_minutes=gap
        )
        assert rows(sessions_df) == reference_sessions(order_rows, gap)


def test_ticket_is_not_buffered_for_order_with_null_timestamp(spark, database, out):
    inbox = Inbox(f"{out}-arrivals")
    source = database()
    for batch in [{"ticket_order": [(1,)]}, {"ticket": [(1, 1, None, NOON)]}]:
        write_to_inbox(inbox, "rows", **batch)
        assert (
            rows(orders.stream_order_fulfilment(spark, source, out, feed=inbox)) == []
        )
    assert rows(Warehouse(spark, out).table("waiting_ticket").read()) == []


def test_tickets_are_scanned_once_for_counting_and_buffering(
    spark, database, out, writes
):
    # Disable AQE so that the initial plan shows which scans are reused.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    # Stub the feed: a real stream uses its own SparkSession, whose writes are not captured.
    stub_feed = SimpleNamespace(
        run=lambda tables, _, warehouse, job, apply: apply(tables, job)
    )
    captured_writes = writes(spark)
    ticket_rows = [(1, 1, None, NOON), (2, 2, None, NOON)]
    source = database(ticket_order=[(1, None, None, NOON)], ticket=ticket_rows)
    assert rows(orders.stream_order_fulfilment(spark, source, out, feed=stub_feed)) == [
        (1, 1, 0)
    ]
    assert rows(Warehouse(spark, out).table("waiting_ticket").read()) == [(2, 2, NOON)]
    assert sum(write.plan.count("/ticket.parquet") for write in captured_writes) == 1


def test_fulfilment_handles_nulls_duplicates_and_empty_batch(spark, database, out):
    inbox = Inbox(f"{out}-arrivals")
    source = database()

    def process_batch(name: str, **records_by_table: list) -> tuple[list, list]:
        write_to_inbox(inbox, name, **records_by_table)
        result = rows(orders.stream_order_fulfilment(spark, source, out, feed=inbox))
        return result, rows(
            Warehouse(spark, out).table("waiting_ticket").read(), "ticket_id"
        )

    def ticket(ticket_id: int | None, order_id: int | None, seconds: int) -> tuple:
        return ticket_id, order_id, None, NOON + timedelta(seconds=seconds)

    order_rows = [(order_id, None, None, NOON) for order_id in (None, 1, 1, 2)]
    ignored = [
        ticket(None, 1, 0),
        ticket(2, None, 0),
        (3, 2, None, None),
        ticket(4, 2, -1),
    ]
    early = [
        ticket(5, 3, 3600),
        ticket(5, 3, 3600),
        ticket(6, 3, 3601),
        ticket(7, 9, 0),
    ]
    assert process_batch(
        "first", ticket_order=order_rows, ticket=[ticket(1, 1, 5), *ignored, *early]
    ) == (
        [(None, 0, None), (1, 2, 5), (1, 2, 5), (2, 0, None)],
        [(5,), (5,), (6,), (7,)],
    )
    late = {
        "ticket_order": [(3, None, None, NOON)],
        "ticket": [ticket(8, 3, 9), ticket(9, 2, 0)],
    }
    expected = ([(None, 0, None), (1, 2, 5), (2, 1, 0), (3, 3, 9)], [(7,)])
    assert process_batch("late", **late) == expected
    assert process_batch("empty", ticket=[]) == expected


def test_source_directory_is_streamed_in_place(spark, database, out):
    source = database()
    for order_ids in [(1, 2, 3), (4,)]:
        for order_id in order_ids:
            write_to_inbox(
                Inbox(source), str(order_id), ticket_order=[(order_id, 7, None, NOON)]
            )
        sessions_df = orders.stream_order_sessions(spark, source, out)
        assert rows(sessions_df) == [(7, NOON, NOON, order_id, 0)]
    assert sorted(path.name for path in Path(out).iterdir()) == [
        "order_session",
        "progress",
    ]


def test_leaderboard_keeps_ties_and_drops_performers_outside_top_n(
    spark, database, out
):
    inbox = Inbox(f"{out}-arrivals")
    performer_ids = (1, 2, 3)
    source = database(
        performer=[(n,) for n in performer_ids],
        live_event=[(n,) for n in performer_ids],
        performance=[(n, n, n) for n in performer_ids],
        event_seller=[(n, None, n) for n in performer_ids],
    )
    write_to_inbox(inbox, "first", ticket=[(0, None, 1)])
    write_to_inbox(
        inbox, "second", ticket=[(1, None, 2), (2, None, 2), (3, None, 3), (4, None, 3)]
    )
    feed = Inbox(inbox.path, max_files=1)
    leaderboard_df = tickets.stream_performer_leaderboard(
        spark, source, out, feed=feed, top=1
    )
    assert rows(leaderboard_df) == [(2, None, 2, 1), (3, None, 2, 1)]


def test_running_stream_picks_up_new_extract_files(spark, database, out):
    source = database(ticket_order=[(1, 7, None, NOON)])
    feed = Inbox(source, every="1 second")
    session_table = Warehouse(spark, out).table("order_session")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_order_sessions, spark, source, out, feed=feed
        )
        while not (session_table.commits() or future.done()):
            time.sleep(0.2)
        write_to_inbox(
            Inbox(f"{out}-upload"), "more", ticket_order=[(2, 7, None, NOON)]
        )
        staged_file = Path(f"{out}-upload", "ticket_order.parquet", "more.parquet")
        staged_file.rename(Path(source, "ticket_order.parquet", staged_file.name))
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert rows(future.result()) == [(7, NOON, NOON, 2, 0)]


def test_backfill_resumes_after_crash_and_is_idempotent(
    spark, messy, out, crash_while_writing
):
    job = tickets.stream_event_vip_tickets
    with crash_while_writing(out, "event_tickets", nth=2):
        job(spark, messy, out, feed=Backfill(4))
    for num_batches in (2, 4):
        assert_matches_sql(
            job(spark, messy, out, feed=Backfill(num_batches)),
            messy,
            get_reference_sql(job),
        )


def test_listing_requests_are_applied_once_despite_redelivery(
    spark, messy, out, crash_while_writing
):
    inbox = Inbox(f"{out}-arrivals")
    requests = generate_dirty_tables(seed=2)["load_request"]
    write_to_inbox(inbox, "first", load_request=requests[::2])
    stream_load_event_sellers(spark, messy, out, feed=inbox)
    write_to_inbox(inbox, "all again", load_request=requests)
    with crash_while_writing(out, "event_seller"):
        stream_load_event_sellers(spark, messy, out, feed=inbox)
    outcomes = rows(stream_load_event_sellers(spark, messy, out, feed=inbox))

    expected = sorted(
        connect_duckdb(messy).sql(get_reference_sql(load_event_sellers)).fetchall()
    )
    assert [(row[0], *row[2:]) for row in outcomes] == [
        (row[0], *row[2:]) for row in expected
    ]
    assert rows(load_event_sellers(spark, messy, out)) == outcomes

    tables = WorkingCopy(Extracts(spark, messy), out)
    inserted_rows = sorted(row[1:4] for row in outcomes if row[4] is None)
    assert (
        rows(tables["event_seller"])
        == rows(tables.origin["event_seller"]) + inserted_rows
    )
    assert len({row[0] for row in inserted_rows}) == len(inserted_rows) > 0
    assert Journal(tables).rejects().count() == len(outcomes) - len(inserted_rows)
