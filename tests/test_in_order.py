"""Tests comparing in-order request loading with a row-by-row reference implementation."""

import re
from datetime import date

import pytest

from stubline.loads.in_order import apply_requests_in_order
from stubline.loads.requests import REQUEST_KINDS
from stubline.sources.schemas import FOREIGN_KEYS, SCHEMAS, id_column
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import WorkingCopy
from tests import made_up as codes
from tests.made_up import generate_dirty_tables, request
from tests.support import rows

pytestmark = pytest.mark.parallel

# The earliest birth dates of patrons who are under 18 and under 21 on the audit date.
UNDER_18_FROM = date(2007, 3, 1)
UNDER_21_FROM = date(2004, 3, 1)


class RequestRejected(Exception):
    pass


def normalize_key(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def need(condition, reason: str):
    if not condition:
        raise RequestRejected(reason)
    return condition


class SequentialLoader:
    def __init__(self, tables: dict[str, list]):
        self.tables = {
            name: {
                row[0]: {**dict.fromkeys(schema.names), **dict(zip(schema.names, row))}
                for row in tables.get(name, [])
            }
            for name, schema in SCHEMAS.items()
            if name not in ("load_request", "incident_log")
        }
        self.last_id = {}
        for kind in REQUEST_KINDS.values():
            column = id_column(kind.table)
            tables_with_id = [
                kind.table,
                *(t for t, keys in FOREIGN_KEYS.items() if column in keys),
            ]
            records = (
                dict(zip(SCHEMAS[t].names, row))
                for t in tables_with_id
                for row in tables.get(t, [])
            )
            ids = [row[column] for row in records if row.get(column) is not None]
            self.last_id[kind.table] = max(ids, default=0)

    def get(self, table: str, key) -> dict:
        return self.tables[table].get(key, {})

    def codes(self, kind: str) -> list[dict]:
        return [
            code
            for code in self.tables["code_list"].values()
            if code["code_kind"] == kind
        ]

    def label(self, kind: str, key) -> str | None:
        return next(
            (
                normalize_key(c["code_name"])
                for c in self.codes(kind)
                if c["code_id"] == key
            ),
            None,
        )

    def buyer(self, ticket: dict) -> dict:
        return self.get(
            "patron", self.get("ticket_order", ticket["order_id"]).get("cust_id")
        )

    def listed(self, table: str, ticket: dict) -> dict:
        listing = self.get("event_seller", ticket["event_seller_id"])
        return self.get(table, listing.get(id_column(table)))

    def sold_to_minor(self, ticket: dict) -> bool:
        return (self.buyer(ticket).get("cust_dob") or date.min) >= UNDER_18_FROM

    def barred(self) -> list[dict]:
        underage_sales = filter(self.sold_to_minor, self.tables["ticket"].values())
        return [
            seller
            for ticket in underage_sales
            if (seller := self.listed("ticket_seller", ticket))
        ]

    @staticmethod
    def matching(candidates, **key) -> list[dict]:
        return [
            row
            for row in candidates
            if all(
                v is not None and normalize_key(row[c]) == normalize_key(v)
                for c, v in key.items()
            )
        ]

    def only(self, entity: str, candidates, **key) -> dict:
        matches = need(self.matching(candidates, **key), f"missing_{entity}")
        need(len(matches) == 1, f"ambiguous_{entity}")
        return matches[0]

    @staticmethod
    def event_key(sent: dict) -> dict:
        key = {"event_name": sent["event_name"]}
        for column in ("begin_date", "end_date"):
            text = sent[column]
            need(
                text is None or re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII),
                "bad_date",
            )
            try:
                key[column] = text and date.fromisoformat(text)
            except ValueError:
                raise RequestRejected("bad_date") from None
        return key

    @staticmethod
    def seller_key(sent: dict) -> dict:
        return {column: sent[column] for column in REQUEST_KINDS["seller"].parameters}

    def performer(self, sent: dict) -> dict:
        types = self.codes("performer_type")
        performer_type = self.only("type", types, code_name=sent["performer_type_name"])
        return {
            "performer_type_id": performer_type["code_id"],
            "performer_name": sent["performer_name"],
        }

    def performance(self, sent: dict) -> dict:
        for text in (sent["start_time"], sent["end_time"]):
            time_pattern = r"([01]\d|2[0-3])(:[0-5]\d){2}"
            need(text is None or re.fullmatch(time_pattern, text, re.ASCII), "bad_time")
        events = self.tables["live_event"].values()
        performers = self.tables["performer"].values()
        event = self.only("event", events, event_name=sent["event_name"])
        performer = self.only(
            "performer", performers, performer_name=sent["performer_name"]
        )
        self.only("stage", self.codes("stage"), code_name=sent["stage_name"])
        gigs = self.matching(self.tables["gig"].values(), event_id=event["event_id"])
        security_count = sum(
            self.label("staff_role", gig["role_id"]) == "security" for gig in gigs
        )
        is_musician = (
            self.label("performer_type", performer["performer_type_id"]) == "musician"
        )
        need(security_count >= 7 or not is_musician, "musician_security")
        return {
            "event_id": event["event_id"],
            "performer_id": performer["performer_id"],
        }

    def event_seller(self, sent: dict) -> dict:
        key = self.event_key(sent)
        seller = self.only(
            "seller", self.tables["ticket_seller"].values(), **self.seller_key(sent)
        )
        event = self.only("event", self.tables["live_event"].values(), **key)
        return {
            "ticket_seller_id": seller["ticket_seller_id"],
            "event_id": event["event_id"],
        }

    def event(self, sent: dict) -> dict:
        key = self.event_key(sent)
        genders = [
            self.label("gender", self.buyer(ticket).get("gender_id"))
            for ticket in self.tables["ticket"].values()
            if (event := self.listed("live_event", ticket))
            and normalize_key(event["event_name"]) == normalize_key(sent["event_name"])
        ]
        attendance = sum(gender not in (None, "male", "female") for gender in genders)
        need(attendance <= 30, "gender_attendance")
        return key

    def seller(self, sent: dict) -> dict:
        need(not self.matching(self.barred(), **self.seller_key(sent)), "barred_seller")
        return self.seller_key(sent)

    def order(self, sent: dict) -> dict:
        patron = need(self.get("patron", sent["cust_id"]), "missing_patron")
        need(self.matching(self.codes("fee"), code_id=sent["fee_id"]), "missing_fee")
        is_vip = self.label("fee", sent["fee_id"]) in ("vip", "vvip")
        need(
            not is_vip or (patron["cust_dob"] or date.min) < UNDER_21_FROM,
            "vip_under_21",
        )
        return {"cust_id": sent["cust_id"], "fee_id": sent["fee_id"]}

    def ticket(self, sent: dict) -> dict:
        need(self.get("ticket_order", sent["order_id"]), "missing_order")
        need(self.get("event_seller", sent["event_seller_id"]), "missing_listing")
        need(self.listed("ticket_seller", sent) not in self.barred(), "barred_seller")
        need(not self.sold_to_minor(sent), "under_18")
        return {
            "order_id": sent["order_id"],
            "event_seller_id": sent["event_seller_id"],
        }

    def submit(self, sent: dict) -> tuple:
        """Apply one request if it passes validation and return ``(request_id, new_id, reason)``."""
        kind = sent["request_kind"]
        try:
            need(kind in REQUEST_KINDS, "unknown_kind")
            row = getattr(self, kind)(
                {**dict.fromkeys(REQUEST_KINDS[kind].parameters), **sent}
            )
        except RequestRejected as exc:
            return sent["request_id"], None, str(exc)
        table = REQUEST_KINDS[kind].table
        new_id = self.last_id[table] = self.last_id[table] + 1
        self.tables[table][new_id] = {id_column(table): new_id, **row}
        return sent["request_id"], new_id, None


def assert_matches_sequential_load(spark, database, out, tables: dict) -> list[tuple]:
    reference = SequentialLoader(tables)
    requests_by_id = {row["request_id"]: row for row in tables["load_request"]}
    expected = [
        reference.submit(requests_by_id[request_id])
        for request_id in sorted(requests_by_id)
    ]

    working_copy = WorkingCopy(Extracts(spark, database(**tables)), out)
    for _ in range(2):
        outcomes_df = apply_requests_in_order(spark, working_copy)
        assert rows(outcomes_df, "request_id", "new_id", "reason") == expected
    for table, _ in REQUEST_KINDS.values():
        columns = SCHEMAS[table].names[:3]
        expected_rows = [
            tuple(row[c] for c in columns)
            for _, row in sorted(reference.tables[table].items())
        ]
        assert rows(working_copy[table], *columns) == expected_rows
    return expected


@pytest.mark.parametrize("seed", [1, 2])
def test_dirty_requests_match_sequential_load(spark, database, out, seed):
    outcomes = assert_matches_sequential_load(
        spark, database, out, generate_dirty_tables(seed)
    )
    assert len({reason for _, _, reason in outcomes}) > 15


def test_tickets_for_new_event_can_cause_later_event_rejection_and_shift_ids(
    spark, database, out
):
    def make_event_params(name: str, day: int) -> dict:
        return {
            "event_name": name,
            "begin_date": f"2025-06-0{day}",
            "end_date": "2025-06-09",
        }

    seller_params = {"ticket_seller_name": "Outlet", "ticket_seller_country": "Land"}
    steps = [
        ("event", make_event_params("Gala", 1)),
        ("event_seller", {**make_event_params("Gala", 1), **seller_params}),
        ("order", {"cust_id": 1, "fee_id": codes.GENERAL}),
        *[("ticket", {"order_id": 1, "event_seller_id": 1})] * 30,
        ("event", make_event_params("gala", 2)),
        ("ticket", {"order_id": 1, "event_seller_id": 1}),
        ("event", make_event_params("GALA", 3)),
        ("event_seller", {**make_event_params("GALA", 3), **seller_params}),
        ("event", make_event_params("Other", 1)),
        ("event_seller", {**make_event_params("Other", 1), **seller_params}),
        *[("ticket", {"order_id": 1, "event_seller_id": 2})] * 31,
        ("event", make_event_params("Other", 2)),
    ]
    tables = {
        "code_list": codes.CODES,
        "ticket_seller": [(1, "Outlet", "Land")],
        "patron": [(1, None, None, None, codes.NON_BINARY)],
        "load_request": [
            request(n, kind, **fields) for n, (kind, fields) in enumerate(steps)
        ],
    }
    outcomes = assert_matches_sequential_load(spark, database, out, tables)
    reasons = [reason for _, _, reason in outcomes if reason]
    assert reasons == ["gender_attendance", "missing_event", "gender_attendance"]
