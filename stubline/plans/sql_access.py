"""SQL interface to the database: tables, report views and per-id metric functions.

Rows added by a load are visible on the next read of any table, view or function.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubline import policy
from stubline.functions.clock import MINUTE_US
from stubline.operators.joins import union_all
from stubline.plans import incidents, metrics, performers
from stubline.sources.model import MODEL_TABLES, model_table
from stubline.sources.tables import Extracts, Source, Tables, open_tables
from stubline.sources.views import ViewBuilder, publish_view


class _MetricFunction(NamedTuple):
    """Definition of a SQL function that looks up ``value`` in ``rows`` by ``key``.

    ``used_in`` names a table that has ``key`` as a foreign key.
    """

    rows: ViewBuilder
    key: str
    value: str
    sql_type: str
    if_unknown: str
    used_in: str

    def values(self, tables: Tables) -> DataFrame:
        """Return the function's lookup table of ``metric_key, metric_value``."""
        return (
            self.rows(tables)
            .selectExpr(self.key, self.value)
            .toDF("metric_key", "metric_value")
        )


_FUNCTIONS = {
    "music_count": _MetricFunction(
        rows=metrics.extended_performers,
        key="performer_id",
        value="num_of_singers_musicians",
        sql_type="BIGINT",
        if_unknown="0",
        used_in="performance",
    ),
    "orchestra_minutes": _MetricFunction(
        rows=lambda tables: metrics.event_orchestra_minutes(tables.spark, tables),
        key="event_id",
        value="total_orchestra_time",
        sql_type="BIGINT",
        if_unknown="NULL",
        used_in="performance",
    ),
    "vip_tickets": _MetricFunction(
        rows=lambda tables: metrics.event_vip_tickets(tables.spark, tables),
        key="event_id",
        value="num_of_vvip_and_vip",
        sql_type="BIGINT",
        if_unknown="0",
        used_in="event_seller",
    ),
    "injury_ratio": _MetricFunction(
        rows=metrics.extended_sellers,
        key="ticket_seller_id",
        value="try_divide(num_injury_links, num_links)",
        sql_type="DOUBLE",
        if_unknown="NULL",
        used_in="event_seller",
    ),
}


def register_metric_functions(tables: Tables) -> None:
    """Define ``music_count``, ``orchestra_minutes``, ``vip_tickets`` and ``injury_ratio`` in SQL.

    Each takes one id. Spark plans a call on an id column as a single join to the metric's lookup
    table, not as a query per row. For a large, skewed column, call them on its distinct ids.
    """
    for name, function in _FUNCTIONS.items():
        publish_view(tables, f"{name}_values", function.values)
        tables.spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) RETURNS {function.sql_type}
            RETURN coalesce(
                (SELECT max(metric_value) FROM {name}_values WHERE metric_key = id),
                {function.if_unknown})
            """)


def sql_metric_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the four SQL metric functions and evaluate them for every referenced id.

    The ids come from performances and listings, so they can include null and orphaned keys.
    """
    tables = open_tables(spark, source)
    register_metric_functions(tables)
    return union_all(
        tables[function.used_in]
        .select(col(function.key).alias("arg_id"))
        .distinct()
        .selectExpr(
            f"'{name}' AS metric", "arg_id", f"double({name}(arg_id)) AS metric_value"
        )
        for name, function in _FUNCTIONS.items()
    )


def orchestra_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return events with orchestra time and their VIP ticket counts, using the SQL functions."""
    tables = open_tables(spark, source)
    register_metric_functions(tables)
    events = tables["live_event"].selectExpr(
        "event_id",
        "event_name",
        "orchestra_minutes(event_id) AS total_orchestra_time",
        "vip_tickets(event_id) AS num_of_vvip_and_vip",
    )
    return events.filter("total_orchestra_time IS NOT NULL")


def _code_ids_sql(kind: str, *labels: str) -> str:
    quoted_labels = ", ".join(f"'{label.lower()}'" for label in labels)
    return (
        f"SELECT code_id FROM codes "
        f"WHERE code_kind = '{kind}' AND lower(rtrim(code_name)) IN ({quoted_labels})"
    )


def _floor_minutes_sql(time_us: str) -> str:
    return f"({time_us} - pmod({time_us}, {MINUTE_US})) DIV {MINUTE_US}"


def _register_file_backed_event_view(tables: Extracts) -> None:
    """Restate ``live_event_extended`` so that it also sees files which others add to the extracts.

    No load announces those, but a path in SQL text is listed again at every read.
    """

    def table_ref(name: str) -> str:
        return "parquet.`{}`".format(tables.location(name).path.replace("`", "``"))

    tables.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW live_event_extended AS
        WITH codes AS (SELECT * FROM {table_ref("code_list")}),
        vip_orders AS (
            SELECT order_id FROM {table_ref("ticket_order")}
            WHERE fee_id IN ({_code_ids_sql("fee", *policy.VIP_FEES)})),
        vip_per_listing AS (
            SELECT event_seller_id, count(*) AS tickets
            FROM {table_ref("ticket")} LEFT SEMI JOIN vip_orders USING (order_id)
            GROUP BY event_seller_id),
        vip_per_event AS (
            SELECT event_id, sum(tickets) AS tickets
            FROM vip_per_listing JOIN {table_ref("event_seller")} USING (event_seller_id)
            GROUP BY event_id),
        orchestras AS (
            SELECT performer_id FROM {table_ref("performer")}
            WHERE performer_type_id IN ({_code_ids_sql("performer_type", policy.ORCHESTRA)})),
        orchestra_time AS (
            SELECT event_id, sum({_floor_minutes_sql("end_us")} - {_floor_minutes_sql("start_us")}) AS played
            FROM {table_ref("performance")} LEFT SEMI JOIN orchestras USING (performer_id)
            GROUP BY event_id)
        SELECT event_id, event_name, begin_date, end_date,
               coalesce(tickets, 0) AS num_of_vvip_and_vip,
               played AS total_orchestra_time
        FROM {table_ref("live_event")}
        LEFT JOIN vip_per_event USING (event_id)
        LEFT JOIN orchestra_time USING (event_id)
        """)


def register_event_view(tables: Tables) -> None:
    """Define the view ``live_event_extended``: the event table with both derived columns."""
    publish_view(
        tables, "live_event_extended", partial(metrics.extended_events, tables.spark)
    )
    if isinstance(tables, Extracts):
        _register_file_backed_event_view(tables)


def publish_reports(tables: Tables) -> None:
    """Publish the three extended tables, the six report views and the four metric functions."""
    metrics.performer_music_count(tables.spark, tables)
    metrics.seller_injury_ratio(tables.spark, tables)
    register_event_view(tables)
    performers.performer_ticket_rank(tables.spark, tables)
    incidents.incident_type_dense_rank(tables.spark, tables)
    register_metric_functions(tables)


def publish_event_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the event table with up-to-date VIP ticket counts and orchestra minutes.

    Every read of the ``live_event_extended`` view reflects the current state of the base tables.
    """
    register_event_view(open_tables(spark, source))
    return spark.table("live_event_extended")


def run_sql(
    spark: SparkSession,
    source: Source,
    *,
    statement: str = "SELECT * FROM performer_ticket_rank",
) -> DataFrame:
    """Publish the model tables, report views and metric functions, then run ``statement``."""
    tables = open_tables(spark, source)
    for name in MODEL_TABLES:
        publish_view(tables, name, partial(model_table, name=name))
    publish_reports(tables)
    return spark.sql(statement)
