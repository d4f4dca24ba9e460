"""Tests for the table state after loads, including failures and reruns."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stubline.loads import appends, guarded, merges, resolution
from stubline.loads.imports import import_ticketing_tables
from stubline.loads.journal import Journal, LoadRejectedError
from stubline.loads.refresh import refresh_performer_tickets
from stubline.loads.requests import REQUEST_KINDS, validate_requests
from stubline.loads.sampling import draw_listings, sample_event_sellers
from stubline.sources.model import open_model_tables
from stubline.sources.tables import Extracts, SchemaMismatch
from stubline.sources.warehouse import Warehouse, WorkingCopy
from tests import made_up as codes
from tests.made_up import request
from tests.support import reshuffled, rows, write_rows

pytestmark = pytest.mark.parallel

DAY = date(2020, 1, 1)
SHOW = {"event_name": "show", "begin_date": "2020-01-01", "end_date": "2020-01-01"}
OUTLET = {"ticket_seller_name": "outlet", "ticket_seller_country": "land"}


def working_copy(spark, source: str, out: str) -> WorkingCopy:
    return WorkingCopy(Extracts(spark, source), out)


def performer_requests(database) -> str:
    valid = request(
        20, "performer", performer_type_name="singer ", performer_name="New"
    )
    invalid = request(
        10, "performer", performer_type_name="Juggler", performer_name="Odd"
    )
    return database(
        performer=[(7, codes.COMEDIAN, "Old")], load_request=[valid, invalid, valid]
    )


EXPECTED_PERFORMERS = [(7, codes.COMEDIAN, "Old"), (8, codes.SINGER, "New")]


@pytest.mark.parametrize("step", ["request_journal", "rejected_request", "performer"])
def test_interrupted_load_leaves_target_unchanged_and_completes_on_rerun(
    spark, database, out, crash_while_writing, step
):
    source = performer_requests(database)
    tables = working_copy(spark, source, out)
    with crash_while_writing(out, step):
        appends.load_performers(spark, source, out)
    assert rows(tables["performer"]) == EXPECTED_PERFORMERS[:1]

    for _ in range(2):
        outcomes_df = appends.load_performers(spark, source, out)
    assert rows(outcomes_df, "request_id", "performer_id") == [(10, None), (20, 8)]
    assert rows(tables["performer"]) == EXPECTED_PERFORMERS
    rejects = rows(
        Journal(tables).rejects(), "request_id", "performer_type_name", "reason"
    )
    assert rejects == [(10, "Juggler", "missing_type")]


def test_incremental_run_loads_only_new_requests(spark, database, out):
    source = performer_requests(database)
    appends.load_performers(spark, source, out)
    late_request = request(
        5, "performer", performer_type_name="Singer", performer_name="Late"
    )
    requests_path = Path(source, "load_request.parquet")
    write_rows(requests_path / "late.parquet", "load_request", [late_request])
    appends.load_performers(spark, source, out)
    performers_df = working_copy(spark, source, out)["performer"]
    assert rows(performers_df) == [*EXPECTED_PERFORMERS, (9, codes.SINGER, "Late")]


def test_all_or_none_writes_nothing_if_one_request_fails(spark, database, out):
    source = performer_requests(database)
    with pytest.raises(LoadRejectedError, match="request 10: missing_type"):
        appends.load_performers(spark, source, out, all_or_none=True)
    assert not Path(out).exists()


def test_allow_missing_stores_null_keys_but_rejects_ambiguous_keys(
    spark, database, out
):
    source = database(
        live_event=[(1, "Show", DAY, DAY)],
        ticket_seller=[(1, "Outlet", "Land"), (2, "OUTLET", "Land ")],
        load_request=[
            request(1, "event_seller", **SHOW),
            request(2, "event_seller", **SHOW, **OUTLET),
        ],
    )
    outcomes_df = appends.load_event_sellers(spark, source, out, allow_missing=True)
    assert rows(outcomes_df, "request_id", "reason") == [
        (1, None),
        (2, "ambiguous_seller"),
    ]
    assert rows(working_copy(spark, source, out)["event_seller"]) == [(1, None, 1)]


@pytest.mark.parametrize(
    "job", [resolution.resolve_names, resolution.resolve_composite_keys]
)
def test_strict_lookups_fail_only_on_requested_ambiguous_keys(spark, database, job):
    existing = {
        "live_event": [
            (1, "Show", DAY, DAY),
            (2, "Twin", DAY, DAY),
            (3, "twin", DAY, DAY),
        ]
    }

    def make_source(event_name: str) -> str:
        event = {**SHOW, "event_name": event_name}
        requests = [
            request(1, "performance", **event),
            request(2, "event_seller", **event),
        ]
        return database(**existing, load_request=requests)

    assert ("ok", 1) in rows(
        job(spark, make_source("show"), strict=True), "status", "resolved_id"
    )
    with pytest.raises(Exception, match="ambiguous key for event_id.*twin"):
        job(spark, make_source("Twin"), strict=True).count()


def test_invalid_request_rejects_entire_batch(spark, database, out):
    booking = {"event_name": "Show", "performer_name": "Act", "stage_name": "Main"}
    source = database(
        live_event=[(1, "Show")],
        performer=[(1, None, "Act")],
        load_request=[
            request(1, "performance", batch_id=1, **booking),
            request(2, "performance", batch_id=1, **booking, end_time="late"),
            request(3, "performance", batch_id=2, **booking, start_time="00:00:01"),
        ],
    )
    for _ in range(2):
        batches_df = appends.load_batches_all_or_nothing(spark, source, out)
    assert rows(batches_df) == [(1, 2, 1, 2, False, 0), (2, 1, 0, None, True, 1)]
    tables = working_copy(spark, source, out)
    assert rows(tables["performance"]) == [(1, 1, 1, codes.MAIN_STAGE, 1_000_000, None)]
    rejects = rows(Journal(tables).rejects(), "request_id", "end_time", "reason")
    assert rejects == [(1, None, "batch_refused"), (2, "late", "bad_time")]


def test_restarted_loads_match_uninterrupted_run(
    spark, messy, out, crash_while_writing
):
    baseline_out = f"{out}-without-stops"
    expected = rows(appends.run_all_loads(spark, messy, baseline_out))
    with crash_while_writing(out, "finished_load"):
        appends.run_all_loads(spark, messy, out)
    with crash_while_writing(out, "performance"):
        appends.run_all_loads(spark, messy, out)
    assert rows(appends.run_all_loads(spark, messy, out)) == expected
    for table_name, _, _, row_count in expected:
        actual = rows(working_copy(spark, messy, out)[table_name])
        assert actual == rows(working_copy(spark, messy, baseline_out)[table_name])
        assert len({row[0] for row in actual}) == row_count


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (guarded.guarded_order_load, "order"),
        (guarded.guarded_performance_load, "performance"),
        (guarded.guarded_ticket_load, "ticket"),
        (guarded.guarded_seller_load, "seller"),
        (guarded.guarded_event_load, "event"),
    ],
)
def test_guarded_loads_append_only_accepted_rows_exactly_once(
    spark, messy, out, job, kind
):
    tables = working_copy(spark, messy, out)
    table_name = REQUEST_KINDS[kind].table
    request_count = (
        tables["load_request"].filter(f"request_kind = '{kind}'").distinct().count()
    )
    id_col = tables[table_name].columns[0]
    job(spark, tables)
    new_ids = rows(job(spark, tables), id_col)
    appended = rows(tables[table_name].exceptAll(tables.origin[table_name]))
    assert appended and [row[:1] for row in appended] == [
        i for i in new_ids if i != (None,)
    ]
    assert Journal(tables).rejects().count() == request_count - len(appended) > 0


def test_validation_partitions_by_kind_and_quarantines_raw_values(spark, database, out):
    source = database(
        load_request=[
            request(1, "event", **SHOW),
            request(2, "seller", **OUTLET),
            request(3, "seller", begin_date="tba"),
            request(4, "refund", start_time="late"),
        ]
    )
    validate_requests(spark, source, out)
    valid = Warehouse(spark, out).table("valid_request")
    assert Path(valid.commits()[-1].path, "request_kind=event").is_dir()
    assert rows(valid.read(), "request_kind", "begin_date") == [
        ("event", DAY),
        ("seller", None),
    ]
    quarantined_df = Warehouse(spark, out).table("quarantined_request").read()
    assert rows(quarantined_df, "request_id", "begin_date", "start_time", "reason") == [
        (3, "tba", None, "bad_date"),
        (4, None, "late", "unknown_kind"),
    ]


def test_merge_event_sellers_is_idempotent(spark, messy, out, crash_while_writing):
    with crash_while_writing(out, "event_seller"):
        merges.merge_event_sellers(spark, messy, out)
    first_df, second_df = (
        merges.merge_event_sellers(spark, messy, out) for _ in range(2)
    )
    assert rows(first_df.drop("outcome")) == rows(second_df.drop("outcome"))
    assert set(rows(second_df, "outcome")) == {("kept",)}
    tables = working_copy(spark, messy, out)
    inserted = first_df.filter("outcome = 'inserted'").count()
    assert (
        tables["event_seller"].count() - tables.origin["event_seller"].count()
        == inserted
        > 0
    )


def test_upsert_events_preserves_name_and_applies_latest_end_date(spark, database, out):
    def make_event_request(
        request_id: int, name: str | None, end_date: str, hour: int
    ) -> dict:
        fields = {**SHOW, "event_name": name, "end_date": end_date}
        return request(
            request_id, "event", **fields, requested_at=datetime(2025, 2, 1, hour)
        )

    duplicate_events = [(2, "Twin", DAY, DAY), (3, "twin", DAY, DAY)]
    source = database(
        live_event=[(1, "Show", DAY, DAY), *duplicate_events],
        load_request=[
            make_event_request(1, "SHOW ", "2020-01-05", hour=9),
            make_event_request(2, "show", "2020-01-03", hour=8),
            make_event_request(3, "Twin", "2020-01-02", hour=8),
            make_event_request(4, "New", "2020-01-02", hour=8),
            make_event_request(5, None, "2020-01-02", hour=8),
        ],
    )
    merges.upsert_events(spark, source, out)
    rerun_df = merges.upsert_events(spark, source, out)
    assert rows(rerun_df, "outcome") == [("ambiguous",), ("unchanged",), ("unchanged",)]
    assert rows(working_copy(spark, source, out)["live_event"]) == [
        (1, "Show", DAY, date(2020, 1, 5)),
        *duplicate_events,
        (4, "New", DAY, date(2020, 1, 2)),
    ]
    rejects_df = Warehouse(spark, out).table("rejected_event_upsert").read()
    assert rows(rejects_df, "request_id", "reason") == [
        (3, "ambiguous_event"),
        (5, "missing_name"),
    ]


@pytest.mark.parametrize("step", ["ticket", "event_seller"])
def test_interrupted_listing_deduplication_completes_on_rerun(
    spark, database, out, crash_while_writing, step
):
    null_key_listings = [(3, None, 1), (4, None, 1)]
    source = database(
        event_seller=[(1, 1, 1), (2, 1, 1), *null_key_listings],
        ticket=[
            (n, None, listing_id) for n, listing_id in enumerate([1, 2, 4, 99, None])
        ],
    )
    with crash_while_writing(out, step):
        merges.merge_duplicate_listings(spark, source, out)
    assert rows(merges.merge_duplicate_listings(spark, source, out)) == [(2, 1, 1, 2)]
    assert rows(merges.merge_duplicate_listings(spark, source, out)) == []
    tables = working_copy(spark, source, out)
    assert rows(tables["event_seller"]) == [(1, 1, 1), *null_key_listings]
    remapped_tickets = rows(tables["ticket"], "ticket_id", "event_seller_id")
    assert remapped_tickets == list(enumerate([1, 1, 4, 99, None]))


def test_refresh_applies_each_batch_exactly_once(
    spark, messy, out, crash_while_writing
):
    expected = rows(refresh_performer_tickets(spark, messy))
    with crash_while_writing(out, "performer_tickets", nth=2):
        refresh_performer_tickets(spark, messy, out)
    for _ in range(2):
        assert rows(refresh_performer_tickets(spark, messy, out)) == expected


def test_import_is_idempotent_and_queryable_from_sql(spark, messy, out):
    first_run, second_run = (
        rows(import_ticketing_tables(spark, messy, out)) for _ in range(2)
    )
    assert first_run == second_run
    assert rows(spark.sql("SELECT * FROM performer")) == rows(
        Extracts(spark, messy)["performer"]
    )
    assert (codes.USHER, "Usher") in rows(
        spark.sql("SELECT role_id, role_name FROM staff_role")
    )


def test_jobs_can_read_the_imported_tables(spark, sample):
    import_ticketing_tables(spark, sample)
    imported = open_model_tables(spark, spark.table)
    extracts = Extracts(spark, sample)
    for table_name in ("code_list", "live_event"):
        assert rows(imported[table_name]) == rows(extracts[table_name])
    incident_rows = rows(extracts["incident_log"])
    linked_rows = [row for row in incident_rows if row[2] is not None]
    linked_ids = {row[0] for row in linked_rows}
    unlinked_rows = {row for row in incident_rows if row[0] not in linked_ids}
    assert Counter(rows(imported["incident_log"])) == Counter(
        [*linked_rows, *unlinked_rows]
    )


def test_import_validates_full_schema_before_writing(spark, database, out):
    source = database()
    invalid_table = pa.table({"gig_id": [1], "event_id": ["one"]})
    pq.write_table(invalid_table, Path(source, "gig.parquet/rows.parquet"))
    with pytest.raises(
        SchemaMismatch, match="gig.event_id.*string.*gig.role_id.*no such column"
    ):
        import_ticketing_tables(spark, source, out)
    assert not Path(out).exists()


def test_sampling_is_uniform_over_sparse_ids_and_deterministic(spark, database):
    source = database(
        ticket_seller=[(2, "A", "Land"), (5, "B", "Land"), (2**40, "b ", "land")],
        live_event=[(-1, "Show", DAY, DAY), (70, "Open end", DAY, None)],
    )
    draws = rows(draw_listings(spark, source, count=6000))
    assert [draw[0] for draw in draws] == list(range(1, 6001))
    pair_counts = Counter(draw[1:] for draw in draws)
    assert len(pair_counts) == 6 and all(
        abs(count - 1000) < 120 for count in pair_counts.values()
    )
    assert [(seller, event) for seller, event, accepted in pair_counts if accepted] == [
        (2, -1)
    ]
    assert rows(draw_listings(spark, reshuffled(spark, source), count=6000)) == draws
    assert rows(draw_listings(spark, source, count=-1)) == []
    assert rows(draw_listings(spark, database(live_event=[(1,)]), count=5)) == []


def test_sampled_listings_are_appended_once_with_unique_ids(spark, messy, out):
    tables = working_copy(spark, messy, out)
    existing = rows(tables["event_seller"])
    for _ in range(2):
        draws = rows(sample_event_sellers(spark, messy, out))
    listings = rows(tables["event_seller"])
    assert len(draws) == len(existing) and listings[: len(existing)] == existing
    assert (
        [row[1:] for row in listings[len(existing) :]]
        == [d[1:3] for d in draws if d[3]]
        != []
    )
    assert len({row[0] for row in listings}) == len(listings)
