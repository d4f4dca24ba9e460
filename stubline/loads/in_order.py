"""Apply all request kinds with sequential semantics, using set-based operations.

Kinds are validated in dependency order. Accepted rows are tagged with their request id, so in
downstream kinds they are visible only to later requests.

One dependency is circular: tickets can push an event name over the attendance threshold, which
rejects later events, whose listings later tickets need. This cycle is iterated to a fixed point.
A request depends only on earlier ones, so each iteration corrects at least the earliest wrong
decision, and the loop converges to the sequential result. One iteration is nearly always enough.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from stubline import policy
from stubline.functions.text import match_key
from stubline.loads import decisions
from stubline.loads.decisions import ADDED_BY
from stubline.loads.journal import assign_accepted_ids, open_journal
from stubline.loads.requests import REQUEST_KINDS, is_accepted, new_id, parse_requests
from stubline.operators.joins import attach_null_safe, union_all
from stubline.operators.ranking import top_n_per_group
from stubline.plans.rules import attendance_per_name, barred_sellers
from stubline.plans.sales import attendance_tickets
from stubline.session import map_concurrently, run_concurrently
from stubline.sources.schemas import SCHEMAS, id_column
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables


def _filter_to_referenced_rows(stored: Tables, request_log: DataFrame) -> Tables:
    """Return ``stored`` with only the orders, patrons and listings reachable from ``request_log``."""

    def filter_table(table: str, *referencing_dfs: DataFrame) -> DataFrame:
        ids = union_all(
            df.select(id_column(table)) for df in referencing_dfs
        ).distinct()
        return materialize(stored[table].join(ids, id_column(table), "left_semi"))

    orders, listings = map_concurrently(
        stored.spark,
        lambda table: filter_table(table, request_log),
        ["ticket_order", "event_seller"],
    )
    patrons = filter_table("patron", request_log, orders)
    return stored.replacing(ticket_order=orders, event_seller=listings, patron=patrons)


def _get_max_ids(stored: Tables) -> DataFrame:
    """Return a single row with the maximum id in use for each target table."""
    ids = union_all(
        (stored.ids_in_use(kind.table) for kind in REQUEST_KINDS.values()),
        fill_missing=True,
    )
    return ids.select(*(F.max(name).alias(name) for name in ids.columns))


class _Replay:
    """Replay a request log against ``stored``, collecting journal rows by kind in ``entries``.

    The large tables are read at initialization and are not rescanned in each iteration.
    """

    def __init__(self, stored: Tables, request_log: DataFrame, as_of: date):
        self.as_of = as_of
        self.requests = {
            kind: parse_requests(request_log, kind) for kind in REQUEST_KINDS
        }
        self.entries: dict[str, DataFrame] = {}
        # Sales to minors are always rejected, so the barred sellers cannot change during the replay.
        self.stored, self.highest, self.barred, self.attendance = run_concurrently(
            stored.spark,
            lambda: _filter_to_referenced_rows(stored, request_log),
            lambda: materialize(_get_max_ids(stored)),
            lambda: materialize(barred_sellers(stored, as_of)),
            lambda: materialize(attendance_per_name(stored)),
        )

    def run(self) -> dict[str, DataFrame]:
        """Validate all requests and return their journal rows, keyed by request kind."""
        requests = self.requests
        self._settle(
            performer=decisions.decide_performers(requests["performer"], self.stored),
            seller=decisions.validate_seller_requests(requests["seller"], self.barred),
            order=decisions.decide_orders(requests["order"], self.stored, self.as_of),
        )
        # The initial estimate counts only tickets on stored listings, which need no new event.
        events = self._decide_events(self._decide_tickets())
        while True:
            self._settle(event=events)
            listings = decisions.decide_listings(
                requests["event_seller"], self._tables()
            )
            self._settle(event_seller=listings)
            self._settle(ticket=self._decide_tickets())
            previous_events = self.entries["event"]
            events = self._decide_events(self.entries["ticket"])
            outcome_cols = ["request_id", "reason"]
            if (
                events.select(outcome_cols)
                .subtract(previous_events.select(outcome_cols))
                .isEmpty()
            ):
                break
        # No other request depends on a performance.
        performances = decisions.decide_guarded_performances(
            requests["performance"], self._tables()
        )
        self._settle(performance=performances)
        return self.entries

    def _settle(self, **validated: DataFrame) -> None:
        def assign_ids(kind: str) -> DataFrame:
            return assign_accepted_ids(validated[kind], kind, self.highest)

        self.entries.update(
            zip(validated, map_concurrently(self.stored.spark, assign_ids, validated))
        )

    def _tables(self) -> Tables:
        """Return the stored tables unioned with the rows accepted so far."""
        updated_tables = {}
        for kind, entries in self.entries.items():
            table = REQUEST_KINDS[kind].table
            accepted = entries.filter(is_accepted()).select(
                *SCHEMAS[table].names, col("request_id").alias(ADDED_BY)
            )
            updated_tables[table] = union_all(
                [self.stored[table], accepted], fill_missing=True
            )
        return self.stored.replacing(**updated_tables)

    def _decide_tickets(self) -> DataFrame:
        return decisions.validate_ticket_requests(
            self.requests["ticket"], self._tables(), self.barred, self.as_of
        )

    def _decide_events(self, tickets: DataFrame) -> DataFrame:
        """Validate the event requests, given the ticket outcomes in ``tickets``."""
        tables = self._tables()
        accepted_tickets = tickets.filter(is_accepted()).select(
            "request_id", "order_id", "event_seller_id"
        )
        qualifying_tickets = (
            attendance_tickets(tables.replacing(ticket=accepted_tickets))
            .join(
                tables["event_seller"].select("event_seller_id", "event_id"),
                "event_seller_id",
            )
            .join(tables["live_event"].select("event_id", "event_name"), "event_id")
            .select(match_key("event_name").alias("name_key"), "request_id")
        )
        min_violating_count = policy.ATTENDANCE_THRESHOLD + 1
        earliest_tickets = top_n_per_group(
            qualifying_tickets,
            ["name_key"],
            ["request_id"],
            min_violating_count,
            "place",
        )
        threshold_crossings = (
            attach_null_safe(earliest_tickets, self.attendance, "name_key")
            .filter(zeroifnull("num_tickets") + col("place") == min_violating_count)
            .select("name_key", col("request_id").alias("crossed_by"))
        )
        names_over_threshold = decisions.find_names_over_threshold(
            self.attendance
        ).unionByName(threshold_crossings)
        return materialize(
            decisions.validate_event_requests(
                self.requests["event"], names_over_threshold
            )
        )


def apply_requests_in_order(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Apply all seven request kinds in submission order, validating each against its table's rule.

    Requests are ordered by ``request_id``, which unlike the timestamp is never null or tied. Each
    request sees the stored rows and those accepted before it: an earlier request can supply a name,
    make one ambiguous, or push an event name over the attendance threshold. The checks are the same
    as in the guarded loads.

    Returns one row per request with its ``new_id`` in ``target_table``, or its rejection
    ``reason``. New ids start above every id that is stored or referenced by a stored row.
    """
    journal = open_journal(spark, source, out_dir)
    request_log = journal.copy["load_request"]
    audit_date = policy.audit_date(as_of)
    pending = journal.unseen(request_log, "in_order", *REQUEST_KINDS)
    if pending is not None:
        journal.record(
            _Replay(journal.copy, pending, audit_date).run(), "in_order", audit_date
        )

    kind_col = col("request_kind")
    unknown_requests = (
        request_log.filter(kind_col.isNull() | ~kind_col.isin(*REQUEST_KINDS))
        .select("request_id", "request_kind", lit("unknown_kind").alias("reason"))
        .distinct()
    )
    target_table = coalesce(
        *(when(kind_col == name, kind.table) for name, kind in REQUEST_KINDS.items())
    )
    return union_all(
        [journal.outcomes(*REQUEST_KINDS), unknown_requests], fill_missing=True
    ).select(
        "request_id",
        "request_kind",
        target_table.alias("target_table"),
        is_accepted().alias("accepted"),
        new_id(),
        "reason",
    )
