"""Tests for business rules and the constraint gate against hand-calculated results."""

from datetime import date

import pytest

from stubline.loads.gates import constraint_gate, enforce_table_checks, gate_batches
from stubline.plans import rules
from stubline.sources.schemas import SCHEMAS
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import Warehouse, WorkingCopy
from tests import made_up as codes
from tests.made_up import request
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel

MINOR_BIRTH_DATE = date(2010, 1, 1)


def attendance_tables(events: list[tuple], tickets_per_event: dict[int, int]) -> dict:
    listings = [
        event for event, count in tickets_per_event.items() for _ in range(count)
    ]
    return {
        "live_event": events,
        "event_seller": [(event, None, event) for event in tickets_per_event],
        "patron": [(1, None, None, None, codes.NON_BINARY)],
        "ticket_order": [(1, 1)],
        "ticket": [(n, 1, listing) for n, listing in enumerate(listings)],
    }


def security_gigs(staff_per_event: dict[int, int]) -> list[tuple]:
    events = [event for event, count in staff_per_event.items() for _ in range(count)]
    return [(n, event, codes.SECURITY) for n, event in enumerate(events)]


def test_attendance_counts_tickets_by_event_name_and_allows_exactly_30(spark, database):
    events = [
        (1, "Thirty"),
        (2, "More"),
        (3, "twin "),
        (4, "Twin"),
        (5, None),
        (6, None),
    ]
    source = database(
        **attendance_tables(events, {1: 30, 2: 31, 3: 16, 4: 16, 5: 30, 6: 1})
    )
    violations_df = rules.rule_gender_attendance(spark, source)
    assert rows(violations_df) == [(None, 31), ("More", 31), ("Twin", 32)]
    assert rows(rules.rule_extra_security(spark, source)) == [(2, 31, 0, 14)]
    assert (
        rows(rules.rule_gender_attendance(spark, source, uncounted=["non-binary"]))
        == []
    )


def test_security_rule_variants_check_different_events(spark, database):
    source = database(
        performer=[(1, codes.MUSICIAN)],
        live_event=[(1,), (2,), (3,), (4,)],
        performance=[(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 3, 1)],
        gig=security_gigs({2: 6, 3: 7, 4: 3}),
    )
    columns = ("performance_id", "num_security")
    assert rows(rules.rule_musician_security(spark, source), *columns) == [
        (1, 0),
        (2, 6),
    ]
    literal_df = rules.rule_musician_security_literal(spark, source, strict=True)
    assert rows(literal_df, *columns) == [(2, 6), (4, 3)]


def test_strict_security_rule_raises_on_duplicate_role_name(spark, database):
    source = database(code_list=[*codes.CODES, (99, "staff_role", "SECURITY ")])
    with pytest.raises(ValueError, match="several staff roles"):
        rules.rule_musician_security_literal(spark, source, strict=True)


def test_audit_is_stored_per_date_and_overwritten_on_rerun(spark, database, out):
    source = database(
        patron=[(1, None, None, date(2004, 2, 29)), (2, None, None, date(2004, 3, 1))],
        ticket_order=[(1, 1, codes.VIP), (2, 2, codes.VVIP), (3, 2, codes.GENERAL)],
    )
    rules.rule_flags(spark, source, out)
    flags_df = rules.rule_flags(spark, source, out)
    next_day_df = rules.rule_flags(spark, source, out, as_of=date(2025, 3, 1))
    assert rows(flags_df.filter("flag = 1")) == [("vip_under_21", 1, 1)]
    assert rows(next_day_df, "flag") == [(0,)] * 4
    audit_df = Warehouse(spark, out).table("audit/2025-02-28/vip_under_21").read()
    assert rows(audit_df, "order_id") == [(2,)]


def test_existing_violation_causes_valid_batch_to_be_rejected(spark, database, out):
    source = database(
        patron=[(1, None, None, MINOR_BIRTH_DATE)],
        ticket_order=[(1, 1, codes.VIP), (2, 1, codes.GENERAL)],
        load_request=[
            request(1, "order", batch_id=1, cust_id=1, fee_id=codes.GENERAL),
            request(2, "order", batch_id=2, cust_id=1, fee_id=codes.GENERAL),
            request(3, "order", batch_id=2, cust_id=1, fee_id=codes.VIP),
        ],
    )
    for _ in range(2):
        assert rows(constraint_gate(spark, source, out)) == [
            (1, "cleaned", 1, 0, True),
            (1, "stored", 1, 1, False),
            (2, "cleaned", 2, 1, False),
            (2, "stored", 2, 2, False),
        ]
    for baseline, expected_orders in {
        "stored": [(1,), (2,)],
        "cleaned": [(2,), (3,)],
    }.items():
        tables = WorkingCopy(Extracts(spark, source), f"{out}/{baseline}")
        assert rows(tables["ticket_order"], "order_id") == expected_orders


def test_each_rule_is_evaluated_once_across_both_baselines(spark, messy, writes):
    # Disable AQE so that the initial plan shows which scans are reused.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    captured_writes = writes(spark)
    enforce_table_checks(spark, messy)
    plans = "".join(write.plan for write in captured_writes)
    assert (plans.count("/ticket.parquet"), plans.count("/gig.parquet")) == (2, 1)


def test_baselines_handle_null_and_duplicate_keys(spark, database, out):
    events = [
        (1, "Twin"),
        (2, "twin "),
        (None, "TWIN"),
        (3, None),
        (3, None),
        (4, "Show"),
    ]
    booking = {"event_name": "Show", "performer_name": "Act", "stage_name": "Main"}
    source = database(
        **attendance_tables(events, {1: 16, 2: 16, 3: 16, 5: 31}),
        performer=[(1, codes.MUSICIAN, "Act")],
        performance=[(1, 4, 1), (1, 4, 1), (None, 4, 1)],
        load_request=[
            *[request(1, "event", 1, event_name="Twin")] * 2,
            request(2, "event", None),
            request(3, "performance", 2, **booking),
        ],
    )
    assert rows(enforce_table_checks(spark, source, out)) == [
        (None, "event", "cleaned", 1, 0, True),
        (None, "event", "stored", 1, 2, False),
        (1, "event", "cleaned", 1, 0, True),
        (1, "event", "stored", 1, 2, False),
        (2, "performance", "cleaned", 1, 2, False),
        (2, "performance", "stored", 1, 4, False),
    ]
    cleaned_df = WorkingCopy(Extracts(spark, source), f"{out}/cleaned")["live_event"]
    assert rows(cleaned_df, "event_id", "event_name") == [(4, "Show"), (6, "Twin")]


# Rule name -> (initial tables with no violations, row that violates the rule, valid row).
INSERT_VALIDATION_CASES = {
    "gender_attendance": (
        attendance_tables([(1, "Twin")], {1: 20, 8: 11, 9: 10}),
        (8, "TWIN", None, None),
        (9, "twin", None, None),
    ),
    "musician_security_literal": (
        {
            "performer": [(1, codes.MUSICIAN)],
            "live_event": [(8,)],
            "gig": security_gigs({8: 2}),
        },
        (8, None, 1, None, None, None),
        (9, 8, 1, None, None, None),
    ),
    "vip_under_21": (
        {"patron": [(1, None, None, MINOR_BIRTH_DATE)]},
        (8, 1, codes.VIP, None),
        (9, 1, codes.GENERAL, None),
    ),
    "seller_under_18": (
        {
            "patron": [(1, None, None, MINOR_BIRTH_DATE)],
            "ticket_order": [(1, 1)],
            "ticket": [(1, 1, 1)],
            "event_seller": [(1, 8)],
        },
        (8, "Sold to a minor", None),
        (9, "Clean", None),
    ),
}


@pytest.mark.parametrize("rule", rules.STANDING_RULES)
def test_gate_enforces_each_rule_on_its_target_table(spark, database, out, rule):
    initial_tables, invalid_row, valid_row = INSERT_VALIDATION_CASES[rule]
    target_table = rules.STANDING_RULES[rule].host
    tables = WorkingCopy(Extracts(spark, database(**initial_tables)), out)
    schema = f"{SCHEMAS[target_table].toDDL()}, request_id long, batch_id long"
    batches_df = make_df(spark, schema, [(*invalid_row, 1, 1), (*valid_row, 2, 2)])
    result_df = gate_batches(tables, rule, batches_df)
    assert rows(result_df) == [(1, 1, 1, False), (2, 1, 0, True)]
    assert rows(tables[target_table].subtract(tables.origin[target_table])) == [
        valid_row
    ]
