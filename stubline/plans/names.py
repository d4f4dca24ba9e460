"""Fuzzy name matching. Names are compared as whole strings, ignoring case and trailing spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from stubline import policy
from stubline.functions.text import match_key
from stubline.operators.components import components_by_shared_key
from stubline.operators.edits import (
    one_edit_matches,
    find_match_candidates,
    shared_edit_signatures,
)
from stubline.operators.joins import attach
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables


def suggest_performer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest an existing performer for each performance request with an unmatched name.

    Candidates are at edit distance 1 (one insertion, deletion or substitution); the one with the
    lowest id is suggested. ``num_candidates`` shows whether the match is unique or ambiguous.
    """
    tables = open_tables(spark, source)
    name_key = match_key("performer_name").alias("text")
    known_names = (
        tables["performer"].select(col("performer_id").alias("id"), name_key).dropna()
    )
    unmatched_requests = materialize(
        tables["load_request"]
        .filter(col("request_kind") == "performance")
        .select("request_id", name_key)
        .dropna()
        .distinct()
        .transform(attach, known_names.select("text").distinct(), "text", "left_anti")
    )
    unmatched_names = unmatched_requests.groupBy("text").agg(
        F.min("request_id").alias("id")
    )
    suggestions = (
        one_edit_matches(unmatched_names, known_names)
        .withColumnRenamed("lowest", "performer_id")
        .join(tables["performer"], "performer_id")
        .join(unmatched_names, "id")
    )
    return unmatched_requests.join(suggestions, "text", "left").select(
        "request_id",
        coalesce("matches", lit(0)).alias("num_candidates"),
        "performer_id",
        col("performer_name").alias("suggested_name"),
    )


def duplicate_patron_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate patron records by transitive fuzzy matching on last name.

    Two patrons match if they have the same birth date and first name and their last names are
    within edit distance 1. ``master_id`` is the lowest id in a group. Patrons with an empty name or
    a null or placeholder birth date are excluded.
    """
    patrons = (
        open_tables(spark, source)["patron"]
        .withColumns(
            {"first": match_key("cust_fname"), "last": match_key("cust_lname")}
        )
        .filter((col("first") != "") & (col("last") != ""))
        .filter(col("cust_dob") != policy.PLACEHOLDER_BIRTH_DATE)
        .select("cust_id", "cust_dob", "first", "last")
    )
    # Chance collisions on the blocking key (birth date, first name) increase with table size.
    # Filter out patrons with no similar last name in their block early.
    patrons = find_match_candidates(patrons, "last", within=["cust_dob", "first"])
    blocks = patrons.groupBy("cust_dob", "first").agg(F.min("cust_id").alias("block"))
    candidates = materialize(
        attach(patrons, blocks, ["cust_dob", "first"]).select(
            "cust_id", "block", "last"
        )
    )
    spellings = candidates.groupBy("block", "last").agg(
        F.min("cust_id").alias("spelling"), count("*").alias("patrons")
    )
    signatures = shared_edit_signatures(
        spellings, "last", across="spelling", within=["block"]
    )
    links = signatures.withColumn("link", struct("block", "gap"))
    components = components_by_shared_key(links, "spelling", "link", "master_id")
    grouped = spellings.join(components, "spelling", "left").withColumn(
        "master_id", coalesce("master_id", "spelling")
    )
    group_sizes = grouped.groupBy("master_id").agg(F.sum("patrons").alias("group_size"))
    duplicate_groups = attach(
        grouped, group_sizes.filter(col("group_size") > 1), "master_id"
    )
    return attach(candidates, duplicate_groups, ["block", "last"]).select(
        "cust_id", "master_id", "group_size"
    )
