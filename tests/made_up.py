"""Synthetic test data. All names, birth dates and purchases are fictional."""

import random
from datetime import date, datetime, timedelta

from stubline.loads.requests import REQUEST_KINDS

MUSICIAN, SINGER, ORCHESTRA, COMEDIAN = 1, 2, 3, 4
MALE = 11
FEMALE = 12
NON_BINARY = 13
UNNAMED_GENDER = 14
VIP, VVIP, GENERAL, VIP_LOOKALIKE = 21, 22, 23, 24
SECURITY, USHER = 31, 32
INJURY, THEFT, FIGHT, NOISE = 41, 42, 43, 44
MAIN_STAGE, TENT = 51, 52

CODES = [
    (MUSICIAN, "performer_type", "Musician"),
    (SINGER, "performer_type", "Singer"),
    (ORCHESTRA, "performer_type", "Orchestra"),
    (COMEDIAN, "performer_type", "Comedian"),
    (MALE, "gender", "Male"),
    (FEMALE, "gender", "FEMALE "),
    (NON_BINARY, "gender", "Non-binary"),
    (UNNAMED_GENDER, "gender", None),
    (VIP, "fee", "vip "),
    (VVIP, "fee", "VVIP"),
    (GENERAL, "fee", "General"),
    (VIP_LOOKALIKE, "fee", " VIP"),
    (SECURITY, "staff_role", "Security"),
    (USHER, "staff_role", "Usher"),
    (INJURY, "incident_type", "Injury"),
    (THEFT, "incident_type", "Theft"),
    (FIGHT, "incident_type", "Fight"),
    (NOISE, "incident_type", "Noise"),
    (MAIN_STAGE, "stage", "Main"),
    (TENT, "stage", "Tent"),
]

_EDGE_CASE_CODES = [
    (5, "performer_type", "ORCHESTRA "),
    (6, "performer_type", None),
    (25, "fee", None),
    (33, "staff_role", "security"),
    (45, "incident_type", None),
    (53, "stage", "tent"),
    (54, "stage", "VIP"),
    (61, "Fee", "VIP"),
]

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "aa",
    "aab",
    "🎪",
    "é",
    "é",
    'say "hi", x',
    "x" * 90,
    "x" * 91,
]
_BAD_TIMES = [
    "24:00:00",
    "9:00:00",
    "10:00:00\n",
    " 10:00:00",
    "١٠:٠٠:٠٠",
    "10:60:00",
    "",
]
_BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2020-1-01",
    "2020-01-01\n",
    "2020-01-01 00:00",
    "",
]
_BIRTH_DATES = [
    *[date(1980, 5, 5)] * 6,
    date(1900, 1, 1),
    date(2004, 2, 29),
    date(2004, 3, 1),
    date(2007, 2, 28),
]


def request(request_id: int, kind: str | None, batch_id: int = 1, **parameters) -> dict:
    """Build a request log row."""
    return {
        "request_id": request_id,
        "batch_id": batch_id,
        "request_kind": kind,
        **parameters,
    }


class _DirtyDataGenerator(random.Random):
    """Samples from small value pools so that ties, duplicates and near-duplicates are common."""

    def ids(self, count: int) -> list[int]:
        return [*self.sample(range(-5, 2 * count), count - 1), 2**40]

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def link(self, ids: list[int]) -> int | None:
        """Return a skewed foreign key: ``ids[0]`` a third of the time, sometimes null or orphaned."""
        return self.maybe(
            self.choices([ids[0], self.choice(ids), 777_777], [33, 62, 5])[0]
        )

    def respelt(self, text: str | None) -> str | None:
        if text is None:
            return None
        pos = self.randrange(len(text) + 1)
        equivalents = [text, text.upper(), text + "  "]
        near_matches = [
            " " + text,
            text + "\t",
            text[:pos] + "b" + text[pos:],
            text[:pos] + text[pos + 1 :],
        ]
        return self.choice(equivalents if self.random() < 0.85 else near_matches)

    def name(self, prefix: str, cardinality: int) -> str | None:
        base_name = f"{prefix} {self.randrange(cardinality)}"
        return self.maybe(
            self.respelt(
                self.choice(_EDGE_CASE_TEXTS) if self.random() < 0.15 else base_name
            )
        )

    def moment(self) -> datetime | None:
        # Daylight saving time starts on 2024-03-10 in the test session's time zone.
        base_time = self.choice(
            [datetime(2019, 12, 31, 22), datetime(2024, 3, 10), datetime(2025, 1, 1)]
        )
        offset = timedelta(
            minutes=30 * self.randrange(9), microseconds=self.choice([0, 0, 1, -1])
        )
        return self.maybe(base_time + offset)

    def dates(self) -> tuple[date | None, date | None]:
        begin = self.choice(
            [date(2009, 12, 27), date(2019, 12, 27), date(1969, 12, 27)]
        )
        begin += timedelta(self.randrange(10))
        return self.maybe(begin), self.maybe(
            begin + timedelta(self.choice([-1, 0, 0, 1, 3, 4000]))
        )

    def times(self) -> list[int | None]:
        even_hours = self.choices(range(0, 86_400_000_000, 7_200_000_000), k=2)
        return [
            self.maybe(hour + self.choice([0, 0, 59_999_999])) for hour in even_hours
        ]

    def as_text(self, day: date | None) -> str | None:
        return (
            self.choice(_BAD_DATES) if self.random() < 0.06 else day and day.isoformat()
        )


def _generate_dirty_requests(
    gen: _DirtyDataGenerator, tables: dict[str, list]
) -> list[dict]:
    def get_candidate_ids(table: str) -> list[int]:
        existing_ids = [row[0] for row in tables[table]]
        return [
            *existing_ids,
            *range(max(existing_ids) + 1, max(existing_ids) + len(existing_ids) // 3),
        ]

    events = [row[1:] for row in tables["live_event"]]
    events += [(gen.name("Fair", 9), *gen.dates()) for _ in range(12)]
    sellers = [row[1:] for row in tables["ticket_seller"]] + [
        ("New", "Aland"),
        ("New", "Bland"),
    ]
    performer_names = [row[2] for row in tables["performer"]] + [
        f"Debut {n}" for n in range(10)
    ]
    minor_ids = [row[0] for row in tables["patron"][-3:]]
    minor_order_ids = [row[0] for row in tables["ticket_order"] if row[1] in minor_ids]
    requests = []
    for request_id in gen.ids(900):
        kind = gen.choice(
            [
                *REQUEST_KINDS,
                *REQUEST_KINDS,
                "performance",
                "event_seller",
                "Order",
                None,
            ]
        )
        (event, begin, end), (seller, country) = gen.choice(events), gen.choice(sellers)
        values = {
            "performer_type_name": gen.respelt(gen.choice(CODES[:5])[2]),
            "performer_name": gen.respelt(gen.choice(performer_names)),
            "event_name": gen.respelt(event),
            "stage_name": gen.respelt(
                gen.choice(["Main", "Main", "VIP", "Tent", None])
            ),
            "start_time": gen.maybe(
                gen.choice(["00:00:00", "23:59:59"] * 30 + _BAD_TIMES)
            ),
            "end_time": gen.maybe(gen.choice(["09:05:01"] * 60 + _BAD_TIMES)),
            "begin_date": gen.as_text(begin),
            "end_date": gen.as_text(gen.choice([end] * 5 + [date(1, 1, 1)])),
            "ticket_seller_name": gen.respelt(seller),
            "ticket_seller_country": gen.respelt(country),
            "cust_id": gen.link(get_candidate_ids("patron")),
            "fee_id": gen.link([VIP, VVIP, GENERAL, VIP_LOOKALIKE, 25, 61]),
            "order_id": gen.link(
                get_candidate_ids("ticket_order") + minor_order_ids * 9
            ),
            "event_seller_id": gen.link(get_candidate_ids("event_seller")),
        }
        param_names = (
            REQUEST_KINDS[kind].parameters
            if kind in REQUEST_KINDS and gen.random() < 0.9
            else values
        )
        row = request(
            request_id,
            kind,
            request_id // 9,
            **{name: values[name] for name in param_names},
        )
        requests += [{**row, "requested_at": gen.moment()}] * gen.choice(
            [1, 1, 1, 2, 3]
        )
    gen.shuffle(requests)
    return requests


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate small tables with nulls, orphans, duplicates, skewed keys and edge-case strings."""
    gen = _DirtyDataGenerator(seed)
    performer_ids = gen.ids(40)
    event_ids = gen.ids(30)
    seller_ids = gen.ids(16)
    listing_ids = gen.ids(60)
    patron_ids = gen.ids(80)
    order_ids = gen.ids(240)
    ticket_ids = gen.ids(900)
    birth_dates = [gen.maybe(gen.choice(_BIRTH_DATES)) for _ in patron_ids]
    birth_dates[-3:] = [date(2007, 3, 1), date(2008, 2, 29), date(2040, 1, 1)]
    fee_ids = [GENERAL, VIP, VVIP, VIP_LOOKALIKE, 25, 54, 61]
    incident_ticket_pairs = dict.fromkeys(
        (
            gen.randrange(150),
            gen.link(ticket_ids) if n % 4 == 0 else gen.choice(ticket_ids[:300]),
        )
        for n in range(240)
    )
    tables = {
        "code_list": CODES + _EDGE_CASE_CODES,
        "performer": [
            (i, gen.link([1, 2, 3, 4, 5, 6, VIP]), gen.name("Act", 60))
            for i in performer_ids
        ],
        "live_event": [(i, gen.name("Fest", 30), *gen.dates()) for i in event_ids],
        "performance": [
            (
                i,
                gen.link(event_ids),
                gen.link(performer_ids),
                gen.link([MAIN_STAGE, TENT]),
                *gen.times(),
            )
            for i in gen.ids(120)
        ],
        "gig": [
            (i, gen.link(event_ids), gen.link([SECURITY, USHER, 33]))
            for i in gen.ids(300)
        ],
        "ticket_seller": [
            (i, gen.name("Outlet", 12), gen.name("Land", 3)) for i in seller_ids
        ],
        "event_seller": [
            (i, gen.link(seller_ids), gen.link(event_ids)) for i in listing_ids
        ],
        "patron": [
            (
                i,
                gen.name("Kim", 2),
                gen.name("Lee", 14),
                birth_date,
                gen.link([13, 11, 12, 13, 14]),
            )
            for i, birth_date in zip(patron_ids, birth_dates)
        ],
        "ticket_order": [
            (i, gen.link(patron_ids), gen.link(fee_ids), gen.moment())
            for i in order_ids
        ],
        "ticket": [
            (i, gen.link(order_ids), gen.link(listing_ids), gen.moment())
            for i in ticket_ids
        ],
        "incident_log": [
            row
            for incident_id, ticket_id in incident_ticket_pairs
            for row in [
                (incident_id, gen.link([41, 42, 43, 45, VIP]), ticket_id, gen.moment())
            ]
            * gen.choice([1, 1, 2])
        ],
    }
    return {**tables, "load_request": _generate_dirty_requests(gen, tables)}
