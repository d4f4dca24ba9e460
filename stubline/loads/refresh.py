"""Incrementally refresh the stored ticket count per performer."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from stubline.plans.performers import performer_totals
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import StoredTable, Warehouse

# A run covers ticket ids in ``(after_id, last_id]``. A null ``after_id`` means no lower bound.
_RUNS_SCHEMA = "run int, year int, after_id long, last_id long, num_tickets long"


def get_performer_ticket_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the named warehouse table of ticket counts, keyed by performer."""
    return warehouse.table(
        name, "performer_id long, num_of_ticket long", ["performer_id"]
    )


def _count_performer_tickets(tables: Tables) -> DataFrame:
    return performer_totals(tables).select("performer_id", "num_of_ticket")


def add_performer_tickets(
    report: StoredTable, tables: Tables, batch_label: str
) -> None:
    """Add the tickets in ``tables`` to the counts, unless ``batch_label`` is already committed."""
    report.accumulate(
        _count_performer_tickets(tables), batch_label, {"num_of_ticket": F.sum}
    )


def _split_deliveries_by_year(tickets: DataFrame, year: int) -> dict[str, DataFrame]:
    issued_at = col("issued_at")
    start, end = (lit(date(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
    return {
        "first": tickets.filter(issued_at.isNull() | (issued_at < start)),
        f"during_{year}": tickets.filter((issued_at >= start) & (issued_at < end)),
        f"after_{year}": tickets.filter(issued_at >= end),
    }


def _apply_run(run: Row, report: StoredTable, tables: Tables) -> None:
    """Merge a recorded run's tickets into the report, skipping batches already committed."""
    ticket_id = col("ticket_id")
    lower_bound = lit(run.after_id).cast("long")
    in_range = (lower_bound.isNull() | (ticket_id > lower_bound)) & (
        ticket_id <= lit(run.last_id)
    )
    tickets = tables["ticket"].filter(in_range)
    if run.run == 1:
        for batch_label, batch_tickets in _split_deliveries_by_year(
            tickets, run.year
        ).items():
            add_performer_tickets(
                report, tables.replacing(ticket=batch_tickets), batch_label
            )
    elif run.after_id is None:
        report.replace(
            _count_performer_tickets(tables.replacing(ticket=tickets)), f"run_{run.run}"
        )
    else:
        add_performer_tickets(
            report, tables.replacing(ticket=tickets), f"run_{run.run}"
        )


def _plan_next_run(last_run: Row | None, tickets: DataFrame, year: int) -> Row | None:
    """Plan a run for the tickets not processed as of ``last_run``, or return None if up to date."""
    high_watermark = last_run and last_run.last_id
    old_count_expr = count_if(col("ticket_id") <= lit(high_watermark))
    last_id, total_count, old_count = tickets.select(
        F.max("ticket_id"), count("*"), old_count_expr
    ).first()
    if last_run and total_count == old_count == last_run.num_tickets:
        return None
    after_id = (
        high_watermark if last_run and old_count == last_run.num_tickets else None
    )
    run_number = last_run.run + 1 if last_run else 1
    return Row(
        run=run_number,
        year=year,
        after_id=after_id,
        last_id=last_id,
        num_tickets=total_count,
    )


def refresh_performer_tickets(
    spark: SparkSession, source: Source, out_dir: str | None = None, *, year: int = 2024
) -> DataFrame:
    """Incrementally refresh the stored tickets-per-performer report with new tickets.

    The first run builds the report from tickets issued before ``year`` or with a null timestamp,
    then merges in that year's tickets, followed by all later ones. Subsequent runs merge tickets
    with ids above the high watermark recorded in ``refresh_run``. Ids are assumed to increase in
    arrival order; if the ticket count at or below the watermark changes, the run does a full refresh.

    Returns the final report alongside the initial counts.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, out_dir)
    report = get_performer_ticket_table(warehouse, "performer_tickets")
    runs = warehouse.table("refresh_run", _RUNS_SCHEMA)
    if last_run := runs.read().orderBy(desc("run")).first():
        _apply_run(last_run, report, tables)
    if next_run := _plan_next_run(last_run, tables["ticket"], year):
        run_cols = (
            lit(next_run[f.name]).cast(f.dataType).alias(f.name) for f in runs.schema
        )
        runs.append(spark.range(1, numPartitions=1).select(*run_cols))
        _apply_run(next_run, report, tables)

    initial_counts = report.read_commit("first").toDF("performer_id", "tickets_before")
    outcome = (
        when(col("tickets_before").isNull(), "inserted")
        .when(col("num_of_ticket") > col("tickets_before"), "updated")
        .otherwise("unchanged")
    )
    return (
        report.read()
        .join(initial_counts, "performer_id", "left")
        .select(
            "performer_id", "tickets_before", "num_of_ticket", outcome.alias("outcome")
        )
    )
