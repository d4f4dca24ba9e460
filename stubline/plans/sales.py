"""Shared transformations over tickets, orders and patrons.

A ticket joins to its event and seller only through its listing (an ``event_seller`` row), and to
its fee and patron only through its order. Tickets are pre-aggregated per listing to avoid join
skew: even a listing with a third of all tickets reduces to one row per task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stubline import policy
from stubline.functions.dates import is_under_age
from stubline.functions.text import matches_any
from stubline.operators.joins import join_salted
from stubline.sources.tables import Tables


def count_tickets(
    tables: Tables, tickets: DataFrame, group_col: str, name: str
) -> DataFrame:
    """Count ``tickets`` per non-null ``event_id`` or ``ticket_seller_id`` of their listing."""
    return (
        tickets.groupBy("event_seller_id")
        .count()
        .join(
            tables["event_seller"].filter(col(group_col).isNotNull()), "event_seller_id"
        )
        .groupBy(group_col)
        .agg(F.sum("count").alias(name))
    )


def tickets_per_event(tables: Tables) -> DataFrame:
    """Return ``num_tickets`` per ``event_id`` with tickets, including ids not in ``live_event``."""
    return count_tickets(tables, tables["ticket"], "event_id", "num_tickets")


def tickets_per_order(tables: Tables) -> DataFrame:
    """Return ``order_id, num_tickets`` for every order id in the ticket table."""
    return tables["ticket"].groupBy("order_id").agg(count("*").alias("num_tickets"))


def tickets_for_orders(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return the tickets that belong to ``orders``.

    Unlike a semi-join, an inner join lets Spark broadcast the tickets if they are the small side.
    """
    return tables["ticket"].join(orders.select("order_id"), "order_id")


def orders_for_patrons(tables: Tables, patrons: DataFrame) -> DataFrame:
    """Return the orders placed by ``patrons``, assumed to be a small subset of all patrons."""
    return join_salted(
        tables["ticket_order"], patrons.select("cust_id"), "cust_id", "order_id"
    )


def vip_orders(tables: Tables) -> DataFrame:
    """Return the orders whose fee is VIP or VVIP."""
    vip_fees = tables.labelled("fee", *policy.VIP_FEES)
    return tables["ticket_order"].join(vip_fees, "fee_id", "left_semi")


def vip_per_event(tables: Tables) -> DataFrame:
    """Return ``event_id, num_of_vvip_and_vip`` for every event id with a VIP or VVIP ticket."""
    tickets = tickets_for_orders(tables, vip_orders(tables))
    return count_tickets(tables, tickets, "event_id", "num_of_vvip_and_vip")


def orders_with_vip_flag(tables: Tables) -> DataFrame:
    """Return all orders with an ``is_vip`` flag, which is false for a null or unknown fee."""
    return tables.flag_label(tables["ticket_order"], "is_vip", "fee", *policy.VIP_FEES)


def patrons_under_age(tables: Tables, age: int, as_of: date | None) -> DataFrame:
    """Return the patrons under ``age`` on ``as_of``, excluding those with an unknown birth date."""
    return tables["patron"].filter(
        is_under_age("cust_dob", age, policy.audit_date(as_of))
    )


def attendance_patrons(
    tables: Tables, uncounted: Sequence[str] = policy.UNCOUNTED_GENDERS
) -> DataFrame:
    """Return the patrons whose tickets count towards the attendance threshold for extra security.

    These patrons have a gender label that is not in ``uncounted``. Jobs publish only aggregate
    ticket counts for them, never individual patron or ticket records.
    """
    genders = tables.codes("gender").filter(~matches_any("gender_name", *uncounted))
    return tables["patron"].join(genders, "gender_id", "left_semi")


def attendance_tickets(
    tables: Tables, uncounted: Sequence[str] = policy.UNCOUNTED_GENDERS
) -> DataFrame:
    """Return the tickets bought by :func:`attendance_patrons`."""
    return tickets_for_orders(
        tables, orders_for_patrons(tables, attendance_patrons(tables, uncounted))
    )


def event_buyers(tables: Tables, events: DataFrame) -> DataFrame:
    """Count tickets per event and buyer for ``events``, as ``event_id, cust_id, num_tickets``.

    A buyer is any non-null ``cust_id`` on an order, whether or not it exists in ``patron``.
    """
    listings = tables["event_seller"].join(events, "event_id", "left_semi")
    orders = tables["ticket_order"].filter(col("cust_id").isNotNull())
    return (
        tables["ticket"]
        .groupBy("order_id", "event_seller_id")
        .count()
        .join(listings, "event_seller_id")
        .join(orders, "order_id")
        .groupBy("event_id", "cust_id")
        .agg(F.sum("count").alias("num_tickets"))
    )
