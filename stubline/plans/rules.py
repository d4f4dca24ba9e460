"""Business rules. Each returns its violating rows, which drive audit flags and write validation."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, to_date, when

from stubline import policy
from stubline.functions.dates import birthday_at_age, is_under_age
from stubline.functions.text import match_key
from stubline.operators.joins import attach, join_salted, union_all, with_counts
from stubline.plans.lineups import (
    performances_of_type,
    performers_of_type,
    security_per_event,
)
from stubline.plans.sales import (
    attendance_tickets,
    count_tickets,
    orders_with_vip_flag,
    orders_for_patrons,
    patrons_under_age,
    tickets_for_orders,
    tickets_per_order,
    vip_orders,
)
from stubline.session import map_concurrently
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import Warehouse


def attendance_per_event(
    tables: Tables, uncounted: Sequence[str] = policy.UNCOUNTED_GENDERS
) -> DataFrame:
    """Return events with tickets counting towards the attendance threshold, and ``num_tickets``."""
    counts = count_tickets(
        tables, attendance_tickets(tables, uncounted), "event_id", "num_tickets"
    )
    return tables["live_event"].join(counts, "event_id")


def attendance_per_name(
    tables: Tables, uncounted: Sequence[str] = policy.UNCOUNTED_GENDERS
) -> DataFrame:
    """Sum attendance by normalized event name, returning ``name_key, event_name, num_tickets``.

    Null names form one group. ``event_name`` is the minimum name among events with counted tickets.
    """
    return (
        attendance_per_event(tables, uncounted)
        .groupBy(match_key("event_name").alias("name_key"))
        .agg(
            F.min("event_name").alias("event_name"),
            F.sum("num_tickets").alias("num_tickets"),
        )
    )


def barred_sellers(
    tables: Tables, as_of: date | None, min_age: int = policy.ADULT_AGE
) -> DataFrame:
    """Return sellers with buyers who are minors on ``as_of``, and ``num_tickets`` sold to them."""
    tickets = tickets_for_orders(
        tables, orders_for_patrons(tables, patrons_under_age(tables, min_age, as_of))
    )
    counts = count_tickets(tables, tickets, "ticket_seller_id", "num_tickets")
    return tables["ticket_seller"].join(counts, "ticket_seller_id")


def rule_gender_attendance(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = policy.ATTENDANCE_THRESHOLD,
    uncounted: Sequence[str] = policy.UNCOUNTED_GENDERS,
) -> DataFrame:
    """Find the event names whose attendance requires extra security. Returns aggregates only.

    These have more than ``threshold`` tickets bought by patrons whose gender label is neither
    Male nor Female. Tickets are counted, not patrons, and events that share a name count together.
    """
    attendance = attendance_per_name(open_tables(spark, source), uncounted)
    return attendance.filter(col("num_tickets") > threshold).drop("name_key")


def rule_extra_security(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = policy.ATTENDANCE_THRESHOLD,
    min_staff: int = policy.EXTRA_SECURITY_STAFF,
) -> DataFrame:
    """Check security staffing for events above the attendance threshold. Returns aggregates only.

    A positive ``shortfall`` is the number of additional staff required.
    """
    tables = open_tables(spark, source)
    events_over_threshold = attendance_per_event(tables).filter(
        col("num_tickets") > threshold
    )
    shortfall = greatest(min_staff - col("num_security"), lit(0))
    return with_counts(
        events_over_threshold, "event_id", security_per_event(tables)
    ).select("event_id", "num_tickets", "num_security", shortfall.alias("shortfall"))


def rule_musician_security(
    spark: SparkSession,
    source: Source,
    *,
    min_staff: int = policy.MUSICIAN_SECURITY_STAFF,
) -> DataFrame:
    """Find musician performances whose own event has too few security staff, or none at all."""
    tables = open_tables(spark, source)
    staffing = with_counts(tables["live_event"], "event_id", security_per_event(tables))
    understaffed = staffing.filter(col("num_security") < min_staff)
    return attach(
        performances_of_type(tables, policy.MUSICIAN), understaffed, "event_id"
    ).select("performance_id", "event_id", "performer_id", "num_security")


def rule_musician_security_literal(
    spark: SparkSession,
    source: Source,
    *,
    min_staff: int = policy.MUSICIAN_SECURITY_STAFF,
    strict: bool = False,
) -> DataFrame:
    """Reproduce the ticketing database's musician security check, including its bugs.

    That check counts the staff of the event whose id equals the *performance's* id, and passes an
    event with no security at all. It explains which inserts the database rejects; to find real
    gaps in staffing, use :func:`rule_musician_security`. With ``strict``, multiple roles named
    Security raise ``ValueError`` instead of all being counted.
    """
    tables = open_tables(spark, source)
    if strict and tables.labelled("staff_role", policy.SECURITY).count() > 1:
        raise ValueError(f"several staff roles are named {policy.SECURITY}")
    understaffed = (
        security_per_event(tables)
        .filter(col("num_security") < min_staff)
        .join(tables["live_event"], "event_id", "left_semi")
        .withColumnRenamed("event_id", "performance_id")
    )
    return (
        tables["performance"]
        .join(understaffed, "performance_id")
        .join(performers_of_type(tables, policy.MUSICIAN), "performer_id")
        .select("performance_id", "performer_type_name", "num_security")
    )


def rule_vip_under_21(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    min_age: int = policy.VIP_AGE,
) -> DataFrame:
    """Find the VIP and VVIP orders, with or without tickets, placed by patrons under 21."""
    tables = open_tables(spark, source)
    underage_patrons = patrons_under_age(tables, min_age, as_of)
    orders = join_salted(vip_orders(tables), underage_patrons, "cust_id", "order_id")
    return orders.select("order_id", "cust_id", "cust_fname", "cust_lname")


def rule_seller_under_18(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    min_age: int = policy.ADULT_AGE,
) -> DataFrame:
    """Find the sellers that sold a ticket to a patron who is under 18 on ``as_of``."""
    barred = barred_sellers(open_tables(spark, source), as_of, min_age)
    return barred.select("ticket_seller_id", "ticket_seller_name")


def eligible_sellers(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """List the sellers that remain eligible because none of their buyers is under 18."""
    tables = open_tables(spark, source)
    return tables["ticket_seller"].join(
        barred_sellers(tables, as_of), "ticket_seller_id", "left_anti"
    )


def rule_customer_under_18(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    min_age: int = policy.ADULT_AGE,
) -> DataFrame:
    """Find the registered patrons under 18, and the date each reaches that age."""
    minors = patrons_under_age(open_tables(spark, source), min_age, as_of)
    return minors.select(
        "cust_id", "cust_dob", birthday_at_age("cust_dob", min_age).alias("adult_on")
    )


def underage_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the adult and VIP age limits as of each order date.

    The standing rules measure age on the audit date, so their violations expire as patrons age;
    these do not. ``days_short`` is the number of days from the order until the age limit is met.
    """
    tables = open_tables(spark, source)
    order_date = to_date("ordered_at")
    is_minor = is_under_age("cust_dob", policy.ADULT_AGE, order_date)
    is_underage_vip = col("is_vip") & is_under_age(
        "cust_dob", policy.VIP_AGE, order_date
    )
    eligible_date = when(
        is_minor, birthday_at_age("cust_dob", policy.ADULT_AGE)
    ).otherwise(birthday_at_age("cust_dob", policy.VIP_AGE))
    violations = (
        orders_with_vip_flag(tables)
        .join(tables["patron"], "cust_id")
        .filter(is_minor | is_underage_vip)
        .select(
            "order_id",
            "cust_id",
            when(is_minor, "under_18").otherwise("vip_under_21").alias("violation"),
            datediff(eligible_date, order_date).cast("long").alias("days_short"),
        )
    )
    return with_counts(violations, "order_id", tickets_per_order(tables))


class Rule(NamedTuple):
    """A standing rule: the table whose inserts it validates and a function returning violations."""

    host: str
    violations: Callable[[Tables, date | None], DataFrame]


STANDING_RULES = {
    "gender_attendance": Rule(
        "live_event", lambda tables, _: rule_gender_attendance(tables.spark, tables)
    ),
    "musician_security_literal": Rule(
        "performance",
        lambda tables, _: rule_musician_security_literal(tables.spark, tables),
    ),
    "vip_under_21": Rule(
        "ticket_order",
        lambda tables, day: rule_vip_under_21(tables.spark, tables, as_of=day),
    ),
    "seller_under_18": Rule(
        "ticket_seller",
        lambda tables, day: rule_seller_under_18(tables.spark, tables, as_of=day),
    ),
}


def rule_flags(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Audit the four standing rules over the whole database and return a 0 or 1 flag for each.

    Violating rows are written to the table ``audit/<as_of>/<rule>``. A rerun for the same date
    overwrites it.
    """
    tables = open_tables(spark, source)
    audit_date = policy.audit_date(as_of)
    warehouse = Warehouse(spark, out_dir)

    def audit_rule(name: str) -> DataFrame:
        violations = STANDING_RULES[name].violations(tables, audit_date)
        stored = warehouse.table(f"audit/{audit_date}/{name}").replace(violations)
        return stored.select(
            lit(name).alias("rule_name"), count("*").alias("num_violations")
        )

    counts = union_all(map_concurrently(spark, audit_rule, STANDING_RULES))
    return counts.withColumn("flag", (col("num_violations") > 0).cast("int"))


def rules_broken(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Flag each standing rule as 1 if it has any violations, without counting or storing them."""
    tables = open_tables(spark, source)
    return union_all(
        spark.range(1, numPartitions=1).select(
            lit(name).alias("rule_name"),
            rule.violations(tables, as_of).exists().cast("int").alias("flag"),
        )
        for name, rule in STANDING_RULES.items()
    )
