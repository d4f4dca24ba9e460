"""Tests against hand-calculated results, to catch bugs shared by a job and its reference SQL."""

from datetime import date, datetime

import pytest

from stubline.loads.appends import load_performances
from stubline.loads.gates import constraint_new_violations
from stubline.plans import audience, audits, incidents, pace, performers, rules, sellers
from tests import made_up as codes
from tests.made_up import request
from tests.support import rows

pytestmark = pytest.mark.parallel

MINOR, ADULT = date(2007, 3, 1), date(2007, 2, 28)


def test_performance_request_reports_first_validation_error(spark, database):
    def make_booking(
        request_id: int, event: str, performer: str, stage: str, start: str = "00:01:00"
    ) -> dict:
        names = {"event_name": event, "performer_name": performer, "stage_name": stage}
        return request(request_id, "performance", start_time=start, **names)

    source = database(
        code_list=[*codes.CODES, (99, "stage", "TENT")],
        live_event=[(1, "Show"), (2, "Twin"), (3, "twin ")],
        performer=[(4, None, "Act"), (5, None, "Twin"), (6, None, "TWIN")],
        performance=[(70,)],
        load_request=[
            make_booking(1, "?", "?", "?", start="24:00:00"),
            make_booking(2, " Show", "Twin", "?"),
            make_booking(3, "Twin", "?", "?"),
            make_booking(4, "Show", None, "Tent"),
            make_booking(5, "Show", "Twin", "?"),
            make_booking(6, "Show", "Act", "Singer"),
            make_booking(7, "Show", "Act", "Tent"),
            *[make_booking(8, "SHOW ", "act", "main")] * 2,
        ],
    )
    *rejected, accepted = rows(load_performances(spark, source))
    entities = ("event", "performer", "stage")
    reasons = [
        "bad_time",
        *(
            f"{error}_{entity}"
            for entity in entities
            for error in ("missing", "ambiguous")
        ),
    ]
    assert rejected == [
        (request_id, *[None] * 6, reason)
        for request_id, reason in enumerate(reasons, 1)
    ]
    assert accepted == (8, 71, 1, 4, codes.MAIN_STAGE, 60_000_000, None, None)


def test_reports_only_violations_introduced_by_pending_tickets(spark, database):
    source = database(
        patron=[
            (1, None, None, ADULT, codes.NON_BINARY),
            (2, None, None, MINOR, codes.MALE),
        ],
        ticket_order=[(1, 1), (2, 2)],
        live_event=[(1, "Tips Over "), (2, "Was Over"), (3, "Reaches 30")],
        ticket_seller=[(1,), (2,)],
        event_seller=[(1, 1, 1), (2, 2, 2), (3, 99, 3)],
        ticket=[
            (-1, 2, 2),
            *(
                (n, 1, listing)
                for n, listing in enumerate([1] * 30 + [2] * 31 + [3] * 29)
            ),
        ],
        load_request=[
            request(
                10 * order + listing, "ticket", order_id=order, event_seller_id=listing
            )
            for order in (1, 2, 2)
            for listing in (1, 2, 3)
        ],
    )
    assert rows(constraint_new_violations(spark, source)) == [
        ("gender_attendance", "tips over", 30, 31),
        ("seller_under_18", "1", 0, 1),
    ]


def test_age_at_sale_is_calculated_as_of_order_date(spark, database):
    source = database(
        patron=[(1, None, None, date(2000, 2, 29))],
        ticket_order=[
            (1, 1, codes.VIP, datetime(2018, 2, 27, 23, 59)),
            (2, 1, codes.GENERAL, datetime(2018, 2, 28)),
            (3, 1, codes.VVIP, datetime(2021, 2, 18)),
            (4, 1, codes.VIP, datetime(2021, 2, 28)),
            (5, 1, codes.VIP, None),
        ],
        ticket=[(1, 1), (2, 1)],
    )
    expected = [(1, 1, "under_18", 1, 2), (3, 1, "vip_under_21", 10, 0)]
    assert rows(rules.underage_at_sale(spark, source)) == expected


def test_seller_scorecard_and_eligibility(spark, database):
    source = database(
        ticket_seller=[
            (1, "Busy", "Land"),
            (2, "Barred", "LAND "),
            (3, "Idle", "Isle"),
        ],
        event_seller=[(1, 1), (2, 1), (3, 2)],
        patron=[(1, None, None, ADULT), (2, None, None, MINOR)],
        ticket_order=[
            (1, 1, codes.VIP),
            (2, 1, codes.GENERAL),
            (3, 2, codes.VIP_LOOKALIKE),
        ],
        ticket=[(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, None, 2), (5, 3, 3)],
        incident_log=[(1, None, 1), (1, None, 2), (2, None, 2), (2, None, 5)],
    )
    assert rows(sellers.seller_scorecard(spark, source)) == [
        (1, 2, 4, 2, 1, 2, False, 1),
        (2, 1, 1, 0, 1, 1, True, 2),
        (3, 0, 0, 0, 0, 0, False, 1),
    ]
    assert rows(rules.eligible_sellers(spark, source)) == [
        (1, "Busy", "Land"),
        (3, "Idle", "Isle"),
    ]
    assert rules.eligible_sellers(spark, source, as_of=date(2025, 3, 1)).count() == 3


def test_top_performers_breaks_ties_at_cutoff_by_lowest_id(spark, database):
    source = database(
        performer=[(n,) for n in range(1, 13)],
        live_event=[(1,)],
        performance=[(0, 1, 12), *((n, 1, n) for n in range(1, 13))],
        event_seller=[(1, None, 1)],
        ticket=[(n, None, 1) for n in range(3)],
    )
    columns = ("place", "performer_id", "num_of_ticket", "performer_ticket_rank")
    expected = [(1, 12, 6, 1), *((n + 1, n, 3, 2) for n in range(1, 10))]
    assert rows(performers.top_performers(spark, source), *columns) == expected


def test_ambiguous_key_audit_reports_only_non_null_duplicate_keys(spark, database):
    day, next_day = date(2020, 1, 1), date(2020, 1, 2)
    source = database(
        performer=[
            (3, None, "Twin"),
            (1, None, "Twin"),
            (2, None, "twin "),
            (4, None, " Twin"),
        ],
        live_event=[
            (5, "Fair", day, day),
            (6, "Fair", day, next_day),
            (7, None),
            (8, None),
        ],
        ticket_seller=[(9, "Outlet", None), (10, "Outlet", None)],
    )
    expected = [("event", 5, 2, [5, 6], 1), ("performer", 1, 3, [1, 2, 3], 2)]
    assert rows(audits.ambiguous_key_audit(spark, source)) == expected


def test_sales_pace_is_compared_at_same_lead_time(spark, database):
    sales = [
        (1, 2023, 1),
        (1, 2023, 8),
        (1, 2023, 8),
        (3, 2024, 5),
        (3, 2024, 8),
        (3, 2024, 11),
    ]
    source = database(
        live_event=[(n, "Fair", date(2023 + n // 3, 6, 10)) for n in (1, 2, 3)],
        event_seller=[(1, None, 1), (3, None, 3)],
        ticket=[
            (n, None, listing, datetime(year, 6, day))
            for n, (listing, year, day) in enumerate(sales)
        ],
    )
    assert rows(pace.event_sales_pace(spark, source)) == [
        (1, 2, 2, 3, None, None),
        (1, 9, 1, 1, None, None),
        (3, -1, 1, 3, 1, 3),
        (3, 2, 1, 2, 1, 3),
        (3, 5, 1, 1, 1, 1),
    ]


def test_incident_rate_by_security_counts_each_ticket_once(spark, database):
    source = database(
        live_event=[(1,), (2,), (3,)],
        gig=[
            (-1, 1, codes.USHER),
            *((n, 2 + (n >= 6), codes.SECURITY) for n in range(13)),
        ],
        performer=[(1, codes.MUSICIAN), (2, codes.SINGER)],
        performance=[(1, 2, 1), (2, 2, 1), (3, 3, 2)],
        event_seller=[(2, None, 2), (3, None, 3)],
        ticket=[(n, None, listing) for n, listing in enumerate([2, 2, 2, 2, 3])],
        incident_log=[(1, codes.INJURY, 0), (2, codes.INJURY, 0), (3, None, 1)],
    )
    assert rows(incidents.incident_rate_by_security(spark, source)) == [
        ("7_plus", False, 1, 1, 0, 0, 0.0),
        ("none", False, 1, 0, 0, 0, None),
        ("under_7", True, 1, 4, 2, 1, 0.5),
    ]


def test_reconciliation_keeps_events_with_only_staff_or_only_tickets(spark, database):
    source = database(
        live_event=[(1,), (2,), (3,)],
        gig=[(1, 1), (2, 2), (3, 2), (4, None)],
        event_seller=[(2, None, 2), (9, None, 9)],
        ticket=[(n, None, listing) for n, listing in enumerate([2, 2, 2, 9, 77, None])],
    )
    assert rows(sellers.staffing_sales_reconciliation(spark, source)) == [
        (1, True, 1, 0, "staff_only", 0.0),
        (2, True, 2, 3, "both", 1.5),
        (9, False, 0, 1, "tickets_only", None),
    ]


def test_heavy_buyer_threshold_is_one_thousandth_of_tickets(spark, database):
    source = database(
        ticket_order=[(1, 10), (2, 20), (3, 20), (4, 30), (5, None)],
        ticket=list(enumerate([1] * 2996 + [2, 2, 3, 4, 5, 99])),
    )
    assert rows(audience.approx_heavy_buyers(spark, source)) == [
        (10, 2996, 3000),
        (20, 3, 3000),
    ]
