"""Tests for reports and derived columns against hand-calculated results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stubline.loads.guarded import guarded_ticket_load
from stubline.plans import audits, incidents, metrics, performers, sql_access
from stubline.sources.schemas import SCHEMAS
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import Warehouse, WorkingCopy
from tests import made_up as codes
from tests.made_up import request
from tests.support import make_df, rows, settings, write_rows

pytestmark = pytest.mark.parallel

MINUTE_US = 60_000_000


def test_ranking_counts_event_per_performance_and_skips_ranks_after_ties(
    spark, database
):
    source = database(
        performer=[
            (1, None, "Twice"),
            (2, None, "Once"),
            (3, None, "Small"),
            (4, None, "Unsold"),
        ],
        live_event=[(1,), (2,), (3,), (4,)],
        performance=[
            (1, 1, 1),
            (2, 1, 1),
            (3, 2, 2),
            (4, 3, 3),
            (5, 4, 3),
            (6, 4, 4),
            (7, 99, 2),
        ],
        event_seller=[(1, None, 1), (2, None, 2), (3, None, 3), (4, None, 99)],
        ticket=[
            (n, None, listing)
            for n, listing in enumerate([1] * 5 + [2] * 10 + [3] * 4 + [4, None])
        ],
    )
    performers.performer_ticket_rank(spark, source)
    assert rows(spark.sql("SELECT * FROM performer_ticket_rank")) == [
        (1, "Twice", 2, 10, 1),
        (2, "Once", 1, 10, 1),
        (3, "Small", 2, 4, 3),
    ]
    assert spark.table("performer_event_counts").count() == 4
    assert spark.table("performer_ticket_counts").count() == 3


def test_incident_types_are_dense_ranked_by_ascending_count(spark, database):
    log_rows = [(1, codes.INJURY, 1), (1, codes.INJURY, 1), (2, codes.THEFT, None)]
    log_rows += [(n, codes.FIGHT, 2) for n in range(3, 8)]
    source = database(
        incident_log=log_rows, ticket=[(1, 1)], ticket_order=[(1, None, codes.VIP)]
    )
    incidents.incident_type_dense_rank(spark, source)
    assert rows(spark.sql("SELECT * FROM incident_type_dense_rank")) == [
        (codes.INJURY, "Injury", 2, 1, 1),
        (codes.THEFT, "Theft", 0, 1, 1),
        (codes.FIGHT, "Fight", 0, 5, 2),
    ]


def test_export_is_globally_sorted_and_overwritten_on_rerun(spark, sample, out):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        performers.export_sorted_ranking(spark, sample, out)
        count = performers.export_sorted_ranking(spark, sample, out).count()
    files = sorted(Path(out, "performer_ranking").rglob("*.parquet"))
    line_numbers = [
        line for file in files for line in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, count + 1))
    assert spark.read.parquet(f"{out}/performer_ranking").count() == count


def test_music_count_requires_music_type_and_existing_event(spark, database):
    source = database(
        performer=[(1, codes.SINGER), (2, codes.COMEDIAN), (3, codes.SINGER)],
        live_event=[(1,)],
        performance=[(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 99, 3)],
    )
    metrics.performer_music_count(spark, source)
    counts = rows(
        spark.table("performer_extended"), "performer_id", "num_of_singers_musicians"
    )
    assert counts == [(1, 2), (2, 0), (3, 0)]


def test_orchestra_minutes_are_summed_unless_strict(spark, database):
    source = database(
        performer=[(1, codes.ORCHESTRA)],
        live_event=[(1,), (2,), (3,), (4,)],
        performance=[
            (1, 2, 1, None, 1410 * MINUTE_US, 30 * MINUTE_US),
            (2, 3, 1, None, 0, 60 * MINUTE_US),
            (3, 3, 1, None, 0, 45 * MINUTE_US),
            (4, 4, 1, None, 0, None),
        ],
    )
    expected = [(1, 0, None), (2, 1, -1380), (3, 2, 105), (4, 1, None)]
    assert rows(metrics.event_orchestra_minutes(spark, source)) == expected
    with pytest.raises(Exception, match="event 3 has several orchestra sets"):
        metrics.event_orchestra_minutes(spark, source, strict=True).count()


def test_injury_ratio_includes_only_events_before_cutoff(spark, database):
    source = database(
        ticket_seller=[(1,), (2,)],
        live_event=[(1, "Eve", date(2009, 12, 31)), (2, "Day", date(2010, 1, 1))],
        event_seller=[(1, 1, 1), (2, 2, 2)],
        ticket=[(1, None, 1), (2, None, 2)],
        incident_log=[
            (1, codes.INJURY, 1),
            (2, codes.THEFT, 1),
            (3, 999, 1),
            (4, codes.INJURY, 2),
        ],
    )
    metrics.seller_injury_ratio(spark, source)
    ratios_df = spark.table("ticket_seller_extended")
    assert rows(ratios_df, "ticket_seller_id", "pct_of_injury_before_2010") == [
        (1, 0.5),
        (2, None),
    ]
    with pytest.raises(Exception, match="seller 2 has no incident links"):
        metrics.seller_injury_ratio(spark, source, strict=True).count()
    pre_2011_df = metrics.seller_injury_ratio(
        spark, source, before=date(2011, 1, 1), strict=True
    )
    assert rows(pre_2011_df, "pct_of_injury_before_2011") == [(0.5,), (1.0,)]


def one_vip_ticket(database) -> str:
    return database(
        live_event=[(1,)],
        event_seller=[(1, None, 1)],
        ticket_order=[(1, None, codes.VIP), (2, None, codes.VIP_LOOKALIKE)],
        ticket=[(1, 1, 1), (2, 2, 1)],
        load_request=[request(1, "ticket", order_id=1, event_seller_id=1)],
    )


def published_vip_tickets(spark) -> int:
    return spark.sql("SELECT num_of_vvip_and_vip FROM live_event_extended").first()[0]


def test_event_view_reflects_new_files(spark, database):
    source = one_vip_ticket(database)
    sql_access.publish_event_columns(spark, source)
    assert published_vip_tickets(spark) == 1
    write_rows(Path(source) / "ticket.parquet" / "more.parquet", "ticket", [(3, 1, 1)])
    assert published_vip_tickets(spark) == 2


def test_event_view_reflects_loads_into_working_copy(spark, database, out):
    source = one_vip_ticket(database)
    tables = WorkingCopy(Extracts(spark, source), out)
    sql_access.publish_event_columns(spark, tables)
    assert published_vip_tickets(spark) == 1
    guarded_ticket_load(spark, tables)
    assert published_vip_tickets(spark) == 2


def test_all_published_views_and_functions_reflect_later_loads(spark, database, out):
    source = database(
        performer=[(1, codes.SINGER), (2, codes.ORCHESTRA)],
        live_event=[(1, None, date(2005, 1, 1))],
        ticket_seller=[(1,)],
        event_seller=[(1, 1, 1)],
        ticket_order=[(1, None, codes.VIP)],
        load_request=[request(1, "ticket", order_id=1, event_seller_id=1)],
    )
    expected = {
        "sum(num_of_singers_musicians) FROM performer_extended": 1,
        "sum(num_of_vvip_and_vip + total_orchestra_time) FROM live_event_extended": 6,
        "sum(pct_of_injury_before_2010) FROM ticket_seller_extended": 1,
        "sum(num_of_event) FROM performer_event_counts": 2,
        "sum(num_of_ticket) FROM performer_ticket_counts": 2,
        "sum(performer_ticket_rank) FROM performer_ticket_rank": 2,
        "sum(num_of_incidents) FROM incident_type_counts": 1,
        "sum(num_of_vvip_and_vip_ticket) FROM incident_type_vip_counts": 1,
        "sum(incidents_dense_rank) FROM incident_type_dense_rank": 1,
        "music_count(1)": 1,
        "orchestra_minutes(1)": 5,
        "vip_tickets(1)": 1,
        "injury_ratio(1)": 1,
    }

    def run_queries() -> dict:
        return {query: spark.sql(f"SELECT {query}").first()[0] for query in expected}

    sql_access.publish_reports(WorkingCopy(Extracts(spark, source), out))
    assert not any(run_queries().values())
    guarded_ticket_load(spark, source, out)
    performances = [(n, 1, n, None, 0, 5 * MINUTE_US) for n in (1, 2)]
    for table, new_rows in {
        "performance": performances,
        "incident_log": [(1, codes.INJURY, 1)],
    }.items():
        stored_table = WorkingCopy(Extracts(spark, source), out).stored(table)
        stored_table.append(make_df(spark, SCHEMAS[table].toDDL(), new_rows))
    assert run_queries() == expected


def test_view_reflects_externally_added_files_after_refresh(spark, database):
    source = database(performer=[(1,)], live_event=[(1,)])
    performers.performer_event_counts(spark, source)
    write_rows(
        Path(source) / "performance.parquet" / "more.parquet",
        "performance",
        [(1, 1, 1)],
    )
    spark.sql("REFRESH TABLE performer_event_counts")
    assert rows(spark.table("performer_event_counts")) == [(1, None, 1)]


def test_metric_functions_accept_any_id_in_select_and_where(spark, database):
    source = one_vip_ticket(database)
    statement = """
        SELECT vip_tickets(1), vip_tickets(99), music_count(NULL),
               orchestra_minutes(1), injury_ratio(1)
        FROM live_event WHERE vip_tickets(event_id) > 0
    """
    result_df = sql_access.run_sql(spark, source, statement=statement)
    assert rows(result_df) == [(1, 0, 0, None, None)]


def test_orphan_audit_writes_one_row_per_foreign_key_violation(spark, database, out):
    source = database(ticket_order=[(1,)], ticket=[(1, 1, None), (2, 8, 9), (3, 1, 9)])
    audits.orphan_key_audit(spark, source, out)
    orphans_df = Warehouse(spark, out).table("orphans/ticket").read()
    assert rows(orphans_df, "ticket_id", "column_name", "key_value") == [
        (2, "event_seller_id", 9),
        (2, "order_id", 8),
        (3, "event_seller_id", 9),
    ]
