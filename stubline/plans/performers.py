"""Reports that rank performers by the tickets their events sold.

All of an event's tickets are attributed to a performer once per performance at that event.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    desc,
    lag,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)

from stubline.operators.joins import attach, with_counts
from stubline.operators.ranking import top_n_per_group, with_row_number, with_rank
from stubline.plans.lineups import appearances
from stubline.plans.sales import tickets_per_event
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.views import publish_view
from stubline.sources.warehouse import Warehouse


def _performances_with_ticket_counts(tables: Tables) -> DataFrame:
    """Return each performance at an existing event, with the event's columns and ``num_tickets``.

    Tickets are pre-aggregated per event to avoid fan-out when joining to performances.
    """
    events = with_counts(tables["live_event"], "event_id", tickets_per_event(tables))
    return attach(tables["performance"], events, "event_id")


def _with_performer_names(tables: Tables, metrics: DataFrame) -> DataFrame:
    performers = tables["performer"].select("performer_id", "performer_name")
    return performers.join(metrics, "performer_id")


def performer_totals(tables: Tables) -> DataFrame:
    """Return id, name, ``num_of_event`` and ``num_of_ticket`` for performers with ticket sales."""
    totals = (
        _performances_with_ticket_counts(tables)
        .groupBy("performer_id")
        .agg(
            F.count("*").alias("num_of_event"),
            F.sum("num_tickets").alias("num_of_ticket"),
        )
    )
    return _with_performer_names(tables, totals.filter(col("num_of_ticket") > 0))


def _event_counts(tables: Tables) -> DataFrame:
    return _with_performer_names(tables, appearances(tables))


def _ticket_counts(tables: Tables) -> DataFrame:
    return performer_totals(tables).drop("num_of_event")


def _ranking(tables: Tables) -> DataFrame:
    return with_rank(performer_totals(tables), "num_of_ticket", "performer_ticket_rank")


def rank_top_performers(totals: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` performers by tickets, then id, with ``place`` and ticket rank.

    Every higher-ranked performer is also in the result, so both are computed from those rows alone.
    """
    sort_keys = [(-col("num_of_ticket")).alias("fewer"), "performer_id"]
    top_rows = sort_array(collect_list(struct(*sort_keys, struct("*").alias("row"))))
    rank = array_position("leaders.fewer", col("leader.fewer"))
    return (
        totals.orderBy(sort_keys)
        .limit(count)
        .select(top_rows.alias("leaders"))
        .select("leaders", posexplode("leaders").alias("index", "leader"))
        .select(
            (col("index").cast("long") + 1).alias("place"),
            "leader.row.*",
            rank.alias("performer_ticket_rank"),
        )
    )


def performer_event_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each performer's appearances at existing events.

    Published as the view ``performer_event_counts``. Performers with no appearances are excluded.
    """
    return publish_view(
        open_tables(spark, source), "performer_event_counts", _event_counts
    )


def performer_ticket_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the tickets sold for the events at which each performer plays.

    Published as the view ``performer_ticket_counts``. Performers with no tickets are excluded.
    """
    return publish_view(
        open_tables(spark, source), "performer_ticket_counts", _ticket_counts
    )


def performer_ticket_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank performers by tickets sold and include their appearance counts.

    Ties share a rank and leave gaps. Published as the view ``performer_ticket_rank``, along with
    the event and ticket count views; the ranking itself computes both counts in one pass.
    """
    tables = open_tables(spark, source)
    performer_event_counts(spark, tables)
    performer_ticket_counts(spark, tables)
    return publish_view(tables, "performer_ticket_rank", _ranking)


def performer_draw(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each performer's average tickets per appearance."""
    totals = performer_totals(open_tables(spark, source))
    return totals.withColumn(
        "tickets_per_event", col("num_of_ticket") / col("num_of_event")
    )


def sorted_performer_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full ranking sorted by rank, then performer id."""
    return performer_ticket_rank(spark, source).orderBy(
        "performer_ticket_rank", "performer_id"
    )


def top_performers(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """List the performers with the most tickets; ties go to the lower performer id."""
    return rank_top_performers(performer_totals(open_tables(spark, source)), count)


def top_events_per_performer(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """List each performer's best-selling events; ties go to the lower event id."""
    tables = open_tables(spark, source)
    performer_events = (
        tables["performance"]
        .join(tables["performer"], "performer_id", "left_semi")
        .select("performer_id", "event_id")
        .distinct()
    )
    event_sales = tables["live_event"].join(tickets_per_event(tables), "event_id")
    top_events = top_n_per_group(
        attach(performer_events, event_sales, "event_id"),
        ["performer_id"],
        [desc("num_tickets"), "event_id"],
        count,
        "place",
    )
    return top_events.select(
        "performer_id", "place", "event_id", "event_name", "num_tickets"
    )


def yearly_performer_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank performers within each year, including their prior-year rank and running ticket total.

    An event belongs to the year in which it begins. ``previous_rank`` is null unless the
    performer sold tickets in the previous calendar year.
    """
    tables = open_tables(spark, source)
    yearly = (
        _performances_with_ticket_counts(tables)
        .filter(col("begin_date").isNotNull() & (col("num_tickets") > 0))
        .groupBy("performer_id", year("begin_date").alias("event_year"))
        .agg(F.sum("num_tickets").alias("num_of_ticket"))
        .join(tables["performer"], "performer_id", "left_semi")
    )
    window = Window.partitionBy("performer_id").orderBy("event_year")
    is_consecutive_year = lag("event_year").over(window) == col("event_year") - 1
    return with_rank(
        yearly, "num_of_ticket", "year_rank", within=["event_year"]
    ).withColumns(
        {
            "previous_rank": when(is_consecutive_year, lag("year_rank").over(window)),
            "tickets_to_date": F.sum("num_of_ticket").over(window),
        }
    )


def export_sorted_ranking(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the full ranking as globally sorted files and return the data read back from them.

    Reading the plain Parquet files in ``<out_dir>/performer_ranking`` in filename order gives
    ``line_no`` 1, 2, 3 and so on, by rank and then performer id. A rerun overwrites the export.
    """
    ranking = _ranking(open_tables(spark, source)).drop("num_of_event")
    numbered = with_row_number(
        ranking, ["performer_ticket_rank", "performer_id"], "line_no"
    )
    warehouse = Warehouse(spark, out_dir)
    return warehouse.export(
        "performer_ranking", numbered.select("line_no", *ranking.columns)
    )
