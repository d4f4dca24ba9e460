"""Sales reports by seller, by event and over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    rank,
    row_number,
    try_divide,
    when,
    year,
)

from stubline import policy
from stubline.functions.aggregates import sum_if
from stubline.functions.dates import is_under_age
from stubline.functions.text import match_key
from stubline.operators.joins import with_counts, with_flag
from stubline.operators.ranking import with_rank
from stubline.plans.lineups import gigs_per_event
from stubline.plans.sales import orders_with_vip_flag, tickets_per_event
from stubline.plans.tallies import seller_listing_counts
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables, open_tables


def _sales_per_seller(tables: Tables, as_of: date) -> DataFrame:
    """Count tickets, VIP tickets, buyers and minors per seller in one pass over the tickets."""
    patrons = tables["patron"].select(
        "cust_id",
        lit(True).alias("registered"),
        is_under_age("cust_dob", policy.ADULT_AGE, as_of).alias("minor"),
    )
    return (
        tables["ticket"]
        .groupBy("event_seller_id", "order_id")
        .count()
        .join(tables["event_seller"], "event_seller_id")
        .join(orders_with_vip_flag(tables), "order_id", "left")
        .groupBy("ticket_seller_id", "cust_id")
        .agg(
            F.sum("count").alias("tickets"), sum_if(col("is_vip"), "count").alias("vip")
        )
        .join(patrons, "cust_id", "left")
        .groupBy("ticket_seller_id")
        .agg(
            F.sum("tickets").alias("num_tickets"),
            F.sum("vip").alias("num_vip_tickets"),
            count("registered").alias("num_patrons"),
            count_if("minor").alias("num_minors"),
        )
    )


def seller_scorecard(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Summarize each seller's listings, sales, buyers, incidents and age rule compliance.

    ``country_rank`` ranks sellers by ticket count within each country.
    """
    tables = open_tables(spark, source)
    incident_counts = (
        tables["incident_log"]
        .join(tables["ticket"], "ticket_id")
        .join(tables["event_seller"], "event_seller_id")
        .groupBy("ticket_seller_id")
        .agg(count_distinct("incident_id").alias("num_incidents"))
    )
    sellers = seller_listing_counts(spark, tables).select(
        "ticket_seller_id",
        "num_listings",
        match_key("ticket_seller_country").alias("country"),
    )
    sales = _sales_per_seller(tables, policy.audit_date(as_of))
    scorecards = with_counts(sellers, "ticket_seller_id", sales, incident_counts)
    ranked = with_rank(
        materialize(scorecards), "num_tickets", "country_rank", within=["country"]
    )
    return ranked.select(
        "ticket_seller_id",
        "num_listings",
        "num_tickets",
        "num_vip_tickets",
        "num_patrons",
        "num_incidents",
        (col("num_minors") > 0).alias("barred"),
        "country_rank",
    )


def ticket_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets and distinct orders by event year, seller country and fee, with subtotals.

    ``detail`` is the number of grouping columns for a row, which distinguishes subtotal nulls from
    unknown values. Tickets with null or unmatched foreign keys are still counted.
    """
    tables = open_tables(spark, source)
    listings = (
        tables["event_seller"]
        .join(tables["live_event"], "event_id", "left")
        .join(tables["ticket_seller"], "ticket_seller_id", "left")
        .select(
            "event_seller_id",
            year("begin_date").alias("event_year"),
            match_key("ticket_seller_country").alias("country"),
        )
    )
    fees = tables.codes("fee").withColumn("fee_name", match_key("fee_name"))

    # An order has one fee and at most one row per year and country. Flagging its first row, overall
    # and in each year, turns the distinct counts at every rollup level into plain sums.
    window = Window.partitionBy("order_id").orderBy("event_year")
    has_order = col("order_id").isNotNull()
    base_counts = (
        tables["ticket"]
        .groupBy("order_id", "event_seller_id")
        .count()
        .join(listings, "event_seller_id", "left")
        .groupBy("order_id", "event_year", "country")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "first": row_number().over(window) == 1,
                "first_of_year": row_number().over(window) == rank().over(window),
            }
        )
        .join(tables["ticket_order"], "order_id", "left")
        .groupBy("event_year", "country", "fee_id")
        .agg(
            F.sum("count").alias("tickets"),
            count_if(has_order).alias("orders"),
            count_if(has_order & col("first_of_year")).alias("orders_of_year"),
            count_if(has_order & col("first")).alias("orders_overall"),
        )
        .join(fees, "fee_id", "left")
    )
    group_cols = ["event_year", "country", "fee_name"]
    totals = base_counts.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("detail"),
        *(
            F.sum(c).alias(c)
            for c in ("tickets", "orders", "orders_of_year", "orders_overall")
        ),
    )
    num_orders = (
        when(col("detail") == 0, col("orders_overall"))
        .when(col("detail") == 1, col("orders_of_year"))
        .otherwise(col("orders"))
    )
    return totals.select(
        "detail",
        *group_cols,
        col("tickets").alias("num_tickets"),
        num_orders.alias("num_orders"),
    )


def staffing_and_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join the gig and ticket counts on event id; a missing count is null."""
    tables = open_tables(spark, source)
    return gigs_per_event(tables).join(tickets_per_event(tables), "event_id", "full")


def staffing_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile staffing with sales per event, keeping events that have only staff or only tickets.

    ``is_known`` is false for event ids missing from the event table.
    """
    tables = open_tables(spark, source)
    status = (
        when(col("num_tickets") == 0, "staff_only")
        .when(col("num_gigs") == 0, "tickets_only")
        .otherwise("both")
    )
    return (
        staffing_and_sales(spark, tables)
        .fillna(0, ["num_gigs", "num_tickets"])
        .transform(with_flag, tables["live_event"], "event_id", "is_known")
        .select(
            "event_id",
            "is_known",
            "num_gigs",
            "num_tickets",
            status.alias("status"),
            try_divide("num_tickets", "num_gigs").alias("tickets_per_gig"),
        )
    )
