"""Event prediction models, trained on events that began before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, expm1, greatest, lit, log1p

from stubline import policy
from stubline.models.fitting import (
    Features,
    clamp,
    fit_linear,
    fit_logistic,
    linear_score,
    predict_probability,
)
from stubline.operators.joins import with_counts
from stubline.plans.incidents import incident_tickets_per_event
from stubline.plans.lineups import (
    gigs_per_event,
    performances_of_type,
    security_per_event,
)
from stubline.plans.sales import tickets_per_event
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables
from stubline.sources.warehouse import Warehouse

# Natural log of the largest bigint; caps log-scale predictions so that counts fit in a bigint.
_LOG_COUNT_LIMIT = 43.6


def _count_per_event(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("event_id").agg(count("*").alias(name))


def _log_transform(*count_cols: str) -> Features:
    return {f"log_{column}": log1p(column) for column in count_cols}


def predict_event_tickets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = policy.TRAINING_CUTOFF,
) -> DataFrame:
    """Return predicted and actual ticket sales for events that begin on or after ``cutoff``.

    Fits a log-log linear regression on an event's listing, staff and set counts and its duration,
    and saves it to ``model/event_tickets``. Sales of the scored events are not used as inputs.
    """
    tables = open_tables(spark, source)
    events = materialize(
        with_counts(
            tables["live_event"].drop("event_name"),
            "event_id",
            tickets_per_event(tables),
            gigs_per_event(tables),
            _count_per_event(tables["event_seller"], "num_listings"),
            _count_per_event(tables["performance"], "num_sets"),
        )
    )
    count_cols = ("num_listings", "num_gigs", "num_sets")
    features = {
        **_log_transform(*count_cols),
        **{f"zero_{column}": col(column) == 0 for column in count_cols},
        "log_extra_days": log1p(greatest(datediff("end_date", "begin_date"), lit(0))),
    }
    model_table = Warehouse(spark, out_dir).table("model/event_tickets")
    fit_linear(
        events.filter(col("begin_date") < cutoff),
        features,
        log1p("num_tickets"),
        model_table,
    )

    log_tickets = clamp(linear_score(model_table, features), 0, _LOG_COUNT_LIMIT)
    return events.filter(col("begin_date") >= cutoff).select(
        "event_id",
        col("num_tickets").alias("actual_tickets"),
        expm1(log_tickets).alias("predicted_tickets"),
    )


def predict_event_injury(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = policy.TRAINING_CUTOFF,
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the predicted injury risk and the actual outcome for each recent event.

    Fits a logistic regression on an event's size, line-up and security staffing, and saves it to
    ``model/event_injury``. Scores events that begin between ``cutoff`` and ``until``, inclusive.
    Incidents at the scored events are not used as inputs.
    """
    tables = open_tables(spark, source)
    events = materialize(
        with_counts(
            tables["live_event"].select("event_id", "begin_date"),
            "event_id",
            tickets_per_event(tables),
            security_per_event(tables),
            incident_tickets_per_event(tables),
            _count_per_event(tables["performance"], "num_sets"),
            _count_per_event(
                performances_of_type(tables, policy.MUSICIAN), "num_musician_sets"
            ),
        )
    )
    understaffed = col("num_security") < policy.MUSICIAN_SECURITY_STAFF
    features = {
        **_log_transform(
            "num_tickets", "num_security", "num_sets", "num_musician_sets"
        ),
        "understaffed": understaffed,
        "understaffed_with_musician": understaffed & (col("num_musician_sets") > 0),
    }
    had_injury = col("injury_tickets") > 0
    model_table = Warehouse(spark, out_dir).table("model/event_injury")
    fit_logistic(
        events.filter(col("begin_date") < cutoff), features, had_injury, model_table
    )

    return events.filter(col("begin_date").between(cutoff, until)).select(
        "event_id",
        had_injury.alias("had_injury"),
        predict_probability(model_table, features).alias("risk"),
    )
