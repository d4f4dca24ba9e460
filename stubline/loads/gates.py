"""Enforce the standing rules as table-level constraints on batches of new rows."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from stubline import policy
from stubline.functions.aggregates import sum_if
from stubline.functions.text import match_key
from stubline.loads.decisions import decide_performances
from stubline.loads.requests import REQUEST_KINDS, is_accepted, parse_requests
from stubline.operators.joins import attach_null_safe, matching, union_all, with_counts
from stubline.operators.keys import with_surrogate_ids
from stubline.plans.rules import (
    STANDING_RULES,
    Rule,
    attendance_per_event,
    attendance_per_name,
    rule_musician_security,
)
from stubline.plans.sales import (
    attendance_tickets,
    orders_for_patrons,
    patrons_under_age,
    tickets_for_orders,
)
from stubline.session import map_concurrently
from stubline.sources.folders import Folder
from stubline.sources.schemas import SCHEMAS, id_column
from stubline.sources.scratch import materialize, output_folder
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import DELETED, StoredTable, Warehouse, WorkingCopy

GATE_RULES = {
    **STANDING_RULES,
    "musician_security": Rule(
        "performance", lambda tables, _: rule_musician_security(tables.spark, tables)
    ),
}

_KIND_OF_TABLE = {kind.table: name for name, kind in REQUEST_KINDS.items()}
_BASELINES = ("stored", "cleaned")


class GateAudit(NamedTuple):
    """Inputs to a gate: one row per baseline violation, and per-batch request and violation counts."""

    violations: DataFrame
    batches: DataFrame


def _find_names_crossing_threshold(tables: Tables, events: DataFrame) -> DataFrame:
    """Return one row per batch and event name that ``events`` push over the attendance threshold."""
    stored_attendance = attendance_per_name(tables).select("name_key", "num_tickets")
    added_attendance = (
        attendance_per_event(tables.replacing(live_event=events))
        .groupBy("batch_id", match_key("event_name").alias("name_key"))
        .agg(F.sum("num_tickets").alias("added"))
    )
    headroom = policy.ATTENDANCE_THRESHOLD - zeroifnull("num_tickets")
    return attach_null_safe(added_attendance, stored_attendance, "name_key").filter(
        (headroom >= 0) & (col("added") > headroom)
    )


def _find_added_violations(
    tables: Tables, rule_name: str, rows: DataFrame, as_of: date
) -> DataFrame:
    """Return one row, with its ``batch_id``, per violation that a batch of ``rows`` would add.

    All batches are validated in one pass. Except for attendance, which aggregates over events, a
    violation belongs to one row of the host table and does not depend on that table's other rows.
    """
    if rule_name == "gender_attendance":
        return _find_names_crossing_threshold(tables, rows)
    host, find_violations = GATE_RULES[rule_name]
    violations = find_violations(tables.replacing(**{host: rows}), as_of)
    return rows.join(violations, id_column(host), "left_semi")


def _count_batch_violations(
    tables: Tables, rule_name: str, rows: DataFrame, as_of: date
) -> DataFrame:
    """Return ``num_requests`` and the ``count`` of new violations for each batch of ``rows``."""
    violation_counts = (
        _find_added_violations(tables, rule_name, rows, as_of)
        .groupBy("batch_id")
        .count()
    )
    request_counts = rows.groupBy("batch_id").agg(count("*").alias("num_requests"))
    return with_counts(request_counts, "batch_id", violation_counts)


def _find_violating_ids(tables: Tables, rule_name: str, as_of: date) -> DataFrame:
    """Return the ids of host table rows involved in a violation, plus ``name_key`` for events."""
    host, find_violations = GATE_RULES[rule_name]
    violations = find_violations(tables, as_of)
    if rule_name == "gender_attendance":
        name_key = match_key("event_name").alias("name_key")
        return matching(
            tables[host].select("event_id", name_key),
            violations.select(name_key),
            "left_semi",
        )
    return violations.select(id_column(host))


def _find_baseline_violations(
    violating_ids: DataFrame, rule_name: str, baseline: str
) -> DataFrame:
    """Return one row per baseline violation, given the stored table's :func:`_find_violating_ids`.

    Cleaning deletes by id, so violating rows with a null id remain. An event with a null id has no
    tickets, so it is not a violation on its own.
    """
    if rule_name == "gender_attendance":
        name_keys = violating_ids.select("name_key").distinct()
        return name_keys if baseline == "stored" else name_keys.limit(0)
    has_null_id = col(id_column(GATE_RULES[rule_name].host)).isNull()
    return violating_ids if baseline == "stored" else violating_ids.filter(has_null_id)


def _get_admissions_table(warehouse: Warehouse, host: str) -> StoredTable:
    return warehouse.table(
        f"gate_admission/{host}", f"request_id long, {SCHEMAS[host].toDDL()}"
    )


def gate_batches(
    working_copy: WorkingCopy,
    rule_name: str,
    rows: DataFrame,
    as_of: date | None = None,
    *,
    audit: GateAudit | None = None,
) -> DataFrame:
    """Append each batch to the rule's host table only if the result would have no violations.

    ``rows`` holds complete host table rows plus ``request_id`` and ``batch_id``. Each batch is
    validated independently against the working copy's origin, so one existing violation rejects
    every batch. Verdicts are written to ``gate_verdict/<rule>/<as_of>``. Accepted requests are
    logged before they are appended, so a rerun with more batches or another date does not
    duplicate them.

    Pass ``audit`` to reuse results if the rule has already been run on the origin and ``rows``.
    """
    (host, find_violations), audit_date = GATE_RULES[rule_name], policy.audit_date(
        as_of
    )
    if audit is None:
        batch_counts = _count_batch_violations(
            working_copy.origin, rule_name, rows, audit_date
        )
        audit = GateAudit(
            find_violations(working_copy.origin, audit_date), batch_counts
        )
    baseline_count = audit.violations.select(count("*")).scalar()
    verdicts = working_copy.warehouse.table(
        f"gate_verdict/{rule_name}/{audit_date}"
    ).replace(
        audit.batches.withColumn("violations_after", baseline_count + col("count"))
        .withColumn("accepted", col("violations_after") == 0)
        .drop("count")
    )
    admissions = _get_admissions_table(working_copy.warehouse, host)
    target = working_copy.stored(host)
    accepted = rows.join(verdicts.filter("accepted"), "batch_id", "left_semi")
    admissions.append(
        accepted.join(admissions.read(), "request_id", "left_anti").select(
            admissions.schema.names
        )
    )
    for label in {c.label for c in admissions.commits()} - {
        c.label for c in target.commits()
    }:
        target.append(admissions.read_commit(label).drop("request_id"), label)
    return verdicts


def _get_requested_rows(tables: Tables, host: str) -> DataFrame:
    """Return ``request_id``, ``batch_id`` and the table's non-id columns per loadable request."""
    requests = parse_requests(tables["load_request"], _KIND_OF_TABLE[host])
    if host == "performance":
        requests = decide_performances(requests, tables)
    loadable = requests.filter(is_accepted()).withColumn(
        "ordered_at", col("requested_at")
    )
    return loadable.select("request_id", "batch_id", *SCHEMAS[host].names[1:])


def numbered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each order request a provisional id: the next available one, in request order."""
    tables = open_tables(spark, source)
    requests = _get_requested_rows(tables, "ticket_order")
    return with_surrogate_ids(
        requests, tables["ticket_order"], "order_id", "request_id"
    )


def _gate_both_baselines(
    tables: Tables, root: Folder, rule_name: str, audit_date: date
) -> DataFrame:
    spark = tables.spark
    host = GATE_RULES[rule_name].host
    id_col = id_column(host)
    admissions = (
        _get_admissions_table(Warehouse(spark, (root / b).path), host).read()
        for b in _BASELINES
    )
    used_ids = union_all(
        [tables.ids_in_use(host), *(df.select(id_col) for df in admissions)]
    )
    rows = with_surrogate_ids(
        _get_requested_rows(tables, host), used_ids, id_col, "request_id"
    )
    # A single plan lets stored and requested rows share the rule's scans and joins. No ticket
    # references a newly assigned id, so a batch adds the same violations to either baseline.
    audit_dfs = [
        _find_violating_ids(tables, rule_name, audit_date),
        _count_batch_violations(tables, rule_name, rows, audit_date),
    ]
    combined = materialize(union_all(audit_dfs, fill_missing=True))
    violating_ids = combined.filter(col("num_requests").isNull()).select(
        audit_dfs[0].columns
    )
    batch_counts = combined.filter(col("num_requests").isNotNull()).select(
        audit_dfs[1].columns
    )
    cleaned = tables.replacing(
        **{host: tables[host].join(violating_ids, id_col, "left_anti")}
    )

    def gate_baseline(baseline: str) -> DataFrame:
        working_copy = WorkingCopy(
            cleaned if baseline == "cleaned" else tables, (root / baseline).path
        )
        if baseline == "cleaned":
            deletions = violating_ids.select(id_col, lit(True).alias(DELETED))
            working_copy.stored(host).upsert(deletions, f"{rule_name}.{audit_date}")
        audit = GateAudit(
            _find_baseline_violations(violating_ids, rule_name, baseline), batch_counts
        )
        verdicts = gate_batches(working_copy, rule_name, rows, audit_date, audit=audit)
        return verdicts.select(
            "batch_id", lit(baseline).alias("baseline"), *verdicts.columns[1:]
        )

    return union_all(map_concurrently(spark, gate_baseline, _BASELINES))


def constraint_gate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    rule: str = "vip_under_21",
    as_of: date | None = None,
) -> DataFrame:
    """Enforce a rule as a table-level constraint on each batch of requests for its host table.

    ``rule`` is ``vip_under_21``, ``seller_under_18``, ``gender_attendance``, ``musician_security``
    or ``musician_security_literal``. The gate runs on two baselines, each with its own working copy
    under ``out_dir``: ``stored`` is the unmodified table, and ``cleaned`` is that table without its
    violating rows. Comparing the two shows the impact of existing violations.
    """
    if rule not in GATE_RULES:
        raise ValueError(f"no rule {rule}; choose from {', '.join(GATE_RULES)}")
    tables = open_tables(spark, source)
    root = output_folder(spark, out_dir)
    return _gate_both_baselines(tables, root, rule, policy.audit_date(as_of))


def enforce_table_checks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Gate the batches of event, seller and performance requests using each table's rule.

    Equivalent to running :func:`constraint_gate` concurrently for attendance, sales to minors and
    musician security.
    """
    tables = open_tables(spark, source)
    root = output_folder(spark, out_dir)
    audit_date = policy.audit_date(as_of)

    def enforce_rule(rule_name: str) -> DataFrame:
        kind_col = lit(_KIND_OF_TABLE[GATE_RULES[rule_name].host]).alias("request_kind")
        verdicts = _gate_both_baselines(tables, root, rule_name, audit_date)
        return verdicts.select("batch_id", kind_col, *verdicts.columns[1:])

    rule_names = ["gender_attendance", "seller_under_18", "musician_security"]
    return union_all(map_concurrently(spark, enforce_rule, rule_names))


def _find_newly_violating_keys(
    tickets: DataFrame, keyed_listings: DataFrame, rule_name: str, threshold: int
) -> DataFrame:
    """Return keys whose ticket count exceeds ``threshold`` only with pending tickets included."""
    return (
        tickets.groupBy("event_seller_id", "pending")
        .count()
        .join(keyed_listings, "event_seller_id")
        .groupBy(lit(rule_name).alias("rule_name"), "violation_key")
        .agg(
            sum_if(~col("pending"), "count").alias("tickets_before"),
            F.sum("count").alias("tickets_after"),
        )
        .filter(
            (col("tickets_before") <= threshold) & (col("tickets_after") > threshold)
        )
    )


def tickets_with_pending(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ticket table as it would be with every ticket request appended.

    Requested tickets are flagged ``pending`` and have a ``request_id`` instead of a ``ticket_id``.
    """
    tables = open_tables(spark, source)
    requested = parse_requests(tables["load_request"], "ticket").select(
        "order_id",
        "event_seller_id",
        col("requested_at").alias("issued_at"),
        "request_id",
    )
    tickets = union_all([tables["ticket"], requested], fill_missing=True)
    return tickets.withColumn("pending", col("request_id").isNotNull())


def constraint_new_violations(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Report only the violations that the pending ticket requests would add.

    This lets the two rules affected by ticket sales be adopted without flagging historical data:
    an event name or seller already in violation is never reported, even if its count increases.
    """
    tables = open_tables(spark, source)
    projected = tables.replacing(ticket=tickets_with_pending(spark, tables))
    listings_by_name = (
        tables["event_seller"]
        .join(tables["live_event"], "event_id")
        .select("event_seller_id", match_key("event_name").alias("violation_key"))
    )
    listings_by_seller = (
        tables["event_seller"]
        .join(tables["ticket_seller"], "ticket_seller_id", "left_semi")
        .select(
            "event_seller_id",
            col("ticket_seller_id").cast("string").alias("violation_key"),
        )
    )
    underage_tickets = tickets_for_orders(
        projected,
        orders_for_patrons(
            projected, patrons_under_age(projected, policy.ADULT_AGE, as_of)
        ),
    )
    threshold = policy.ATTENDANCE_THRESHOLD
    return union_all(
        [
            _find_newly_violating_keys(
                attendance_tickets(projected),
                listings_by_name,
                "gender_attendance",
                threshold,
            ),
            _find_newly_violating_keys(
                underage_tickets, listings_by_seller, "seller_under_18", 0
            ),
        ]
    )
