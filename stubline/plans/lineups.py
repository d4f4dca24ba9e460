"""Performer, performance and staffing queries shared by multiple jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stubline import policy
from stubline.sources.tables import Tables


def performers_of_type(tables: Tables, *labels: str) -> DataFrame:
    """Return the performers whose type matches one of ``labels``, with ``performer_type_name``."""
    return tables["performer"].join(
        tables.labelled("performer_type", *labels), "performer_type_id"
    )


def performances_of_type(tables: Tables, *labels: str) -> DataFrame:
    """Return the performances by existing performers whose type matches one of ``labels``."""
    performers = performers_of_type(tables, *labels)
    return tables["performance"].join(performers, "performer_id", "left_semi")


def appearances(tables: Tables) -> DataFrame:
    """Count performances at existing events as ``performer_id, num_of_event``.

    Two performances at the same event count twice.
    """
    return (
        tables["performance"]
        .join(tables["live_event"], "event_id", "left_semi")
        .groupBy("performer_id")
        .agg(count("*").alias("num_of_event"))
    )


def bookings(tables: Tables) -> DataFrame:
    """Return the distinct ``performer_id, event_id`` pairs whose performer and event both exist."""
    return (
        tables["performance"]
        .join(tables["live_event"], "event_id", "left_semi")
        .join(tables["performer"], "performer_id", "left_semi")
        .select("performer_id", "event_id")
        .distinct()
    )


def security_per_event(tables: Tables) -> DataFrame:
    """Return ``event_id, num_security`` for every event id with a Security gig."""
    return (
        tables["gig"]
        .join(tables.labelled("staff_role", policy.SECURITY), "role_id", "left_semi")
        .groupBy("event_id")
        .agg(count("*").alias("num_security"))
    )


def gigs_per_event(tables: Tables) -> DataFrame:
    """Return ``event_id, num_gigs`` for every non-null event id with a gig of any role."""
    event_gigs = tables["gig"].filter(col("event_id").isNotNull())
    return event_gigs.groupBy("event_id").agg(count("*").alias("num_gigs"))
