"""Performer recommendations based on the community that a patron attends most often.

Communities (the ``scene`` column) are detected from shared lineups, and a performer's popularity
is computed from the buyers of their events. A performer's score is their popularity, scaled to
below 1, plus 1 if they belong to the patron's home community.

Most patrons get their recommendations from the *top performers*: the most popular of their home
community and, once that is exhausted, the most popular overall. Two bitmasks record which of them
a patron has seen, so this path needs one row per visit and none per candidate.

Patrons who have seen too many top performers fall back to an expanding search. There is one
candidate *pool* (``shelf``) per community, plus a global pool. Each pool is split into *buckets*
(``aisle``) of performers whose largest lineup is the same event, ordered by their most popular
performer. The search skips the bucket of an attended event in one step, regardless of lineup size,
and takes the top performers of the first remaining buckets. Only those candidates are checked
against the patron's events. The search expands until no remaining performer could enter the
patron's recommendations, so the result is the same as if every performer had been scored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    getbit,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stubline import policy
from stubline.operators.joins import attach, never_broadcast, union_all
from stubline.operators.ranking import top_n_per_group, number_and_count_rows, with_rank
from stubline.plans.lineups import bookings
from stubline.plans.network import assign_communities
from stubline.plans.sales import event_buyers
from stubline.session import map_concurrently, run_concurrently
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables
from stubline.sources.warehouse import Warehouse

_DEPTH_GROWTH_FACTOR = 8
# One performer per bit of a 64-bit mask.
_NUM_TOP_PERFORMERS = 64


def _build_event_profiles(
    visits: DataFrame, community_bookings: DataFrame
) -> DataFrame:
    """Return the events that have both ``buyers`` and ``acts``, with their dominant ``scene``."""
    dominant_community = F.max(struct("count", "scene"))["scene"]
    lineups = (
        community_bookings.groupBy("event_id", "scene")
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("acts"), dominant_community.alias("scene"))
    )
    buyer_counts = visits.groupBy("event_id").agg(F.count("*").alias("buyers"))
    return materialize(lineups.join(buyer_counts, "event_id"))


def _build_patron_profiles(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return each patron's ``home`` community and number of ``visits``.

    Ties go to the community with the smaller event, which is a stronger signal of preference.
    """
    preference_key = struct("visits", -col("smallest"), "scene")
    return materialize(
        visits.join(events, "event_id")
        .groupBy("cust_id", "scene")
        .agg(F.count("*").alias("visits"), F.min("buyers").alias("smallest"))
        .groupBy("cust_id")
        .agg(
            F.max(preference_key)["scene"].alias("home"),
            F.sum("visits").alias("visits"),
        )
    )


def _explode_candidate_pools(community_col: str) -> Column:
    """Explode into one row for the pool of ``community_col`` and one for the global pool."""
    pool_ids = col(community_col), lit(None).cast("long")
    return explode(array(*(struct(pool_id.alias("scene")) for pool_id in pool_ids)))


def _rank_performers(
    community_bookings: DataFrame, events: DataFrame
) -> tuple[DataFrame, int]:
    """Return the performers seen by at least one patron, and their count.

    ``standing`` is a performer's global rank, by popularity and then by id.
    """
    performer_stats = (
        community_bookings.join(events.drop("scene"), "event_id")
        .groupBy("performer_id", "scene")
        .agg(
            F.sum("buyers").alias("popularity"),
            F.count("*").alias("gigs"),
            F.max(struct("acts", "event_id"))["event_id"].alias("event_id"),
        )
    )
    return number_and_count_rows(
        performer_stats, [desc("popularity"), "performer_id"], "standing"
    )


def _build_candidate_pools(performers: DataFrame) -> list[DataFrame]:
    """Rank the buckets within each pool and the performers within each bucket, as ``slot``."""
    pool_members = performers.withColumn("shelf", _explode_candidate_pools("scene"))
    buckets = pool_members.groupBy("shelf", "event_id").agg(
        F.min("standing").alias("standing")
    )
    ranked_dfs = (
        with_rank(df, "standing", "slot", within=partition_cols, descending=False)
        for df, partition_cols in [
            (buckets, ["shelf"]),
            (pool_members, ["shelf", "event_id"]),
        ]
    )
    return map_concurrently(performers.sparkSession, materialize, ranked_dfs)


def _join_top_n(
    takers: DataFrame, shelves: DataFrame, on: Sequence[str], depth: Column
) -> DataFrame:
    """Join each row of ``takers`` to its top ``depth`` matches in ``shelves``, by ``slot``.

    The join key includes a page of ranks, with pages doubling in size.
    """

    def page_number(rank: Column) -> Column:
        return length(F.bin(rank))

    return (
        takers.withColumn("page", explode(sequence(lit(1), page_number(depth))))
        .transform(never_broadcast)
        .join(shelves.withColumn("page", page_number(col("slot"))), [*on, "page"])
        .filter(col("slot") <= depth)
        .drop("page")
    )


def _select_candidate_columns(candidates: DataFrame) -> DataFrame:
    in_home_community = (col("scene") == col("home")).alias("at_home")
    return candidates.select(
        "cust_id",
        "performer_id",
        "visits",
        "gigs",
        "popularity",
        "standing",
        in_home_community,
    )


def _get_top_performers(performers: DataFrame) -> DataFrame:
    """Return each community's top performers, with their ``local`` and ``overall`` mask bits."""

    def rank_to_bit(rank_col: str) -> Column:
        shifted = call_function(
            "shiftleft", lit(1).cast("long"), col(rank_col).cast("int") - 1
        )
        return when(col(rank_col) <= _NUM_TOP_PERFORMERS, shifted)

    top_performers = top_n_per_group(
        performers, ["scene"], ["standing"], _NUM_TOP_PERFORMERS, "place"
    )
    bits = rank_to_bit("place").alias("local"), rank_to_bit("standing").alias("overall")
    return materialize(
        top_performers.select("performer_id", "scene", "popularity", "standing", *bits)
    )


def _bitmask_agg(bit_col: str) -> Column:
    return zeroifnull(bit_or(bit_col)).alias(bit_col)


def _add_seen_masks(
    patrons: DataFrame,
    visits: DataFrame,
    event_bookings: DataFrame,
    top_performers: DataFrame,
) -> DataFrame:
    """Add ``local`` and ``overall`` bitmasks of the top performers that each patron has seen."""
    top_bookings = event_bookings.join(
        top_performers.withColumnRenamed("scene", "home"), "performer_id"
    )
    local_masks = top_bookings.groupBy("event_id", "home").agg(_bitmask_agg("local"))
    overall_masks = (
        top_bookings.filter(col("overall").isNotNull())
        .groupBy("event_id")
        .agg(_bitmask_agg("overall"))
    )
    return materialize(
        visits.join(patrons, "cust_id")
        .join(materialize(overall_masks), "event_id", "left")
        .transform(attach, local_masks, ["event_id", "home"], "left")
        .groupBy(*patrons.columns)
        .agg(_bitmask_agg("local"), _bitmask_agg("overall"))
    )


def _recommend_from_favourites(
    patrons: DataFrame, top_performers: DataFrame, num_performers: int, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations drawn from top performers, and the patrons who need a wider search."""

    def first_unseen(performers_col: str, seen_mask: Column) -> Column:
        prefix = F.slice(performers_col, 1, count + bit_count(seen_mask))
        return F.filter(prefix, lambda _, index: getbit(seen_mask, index) == 0)

    ranked = sort_array(
        collect_list(struct("standing", "performer_id", "scene", "popularity"))
    )
    top_by_community = top_performers.groupBy(col("scene").alias("home")).agg(
        ranked.alias("local_acts"),
        F.count("*").alias("acts"),
        _bitmask_agg("overall").alias("native"),
    )
    patrons = patrons.join(materialize(top_by_community), "home")
    seen_or_home_mask = col("overall").bitwiseOR(col("native"))
    num_unseen_home = col("acts") - bit_count("local")
    num_unseen_other = min(num_performers, _NUM_TOP_PERFORMERS) - bit_count(
        seen_or_home_mask
    )
    # Fall back to other communities only if the top performers cover the entire home community.
    num_available = num_unseen_home + when(
        col("acts") < _NUM_TOP_PERFORMERS, num_unseen_other
    ).otherwise(0)
    is_complete = (num_available >= count) | lit(num_performers <= _NUM_TOP_PERFORMERS)

    top_overall = (
        top_performers.filter(col("overall").isNotNull()).select(ranked).scalar()
    )
    unseen = first_unseen("local_acts", col("local")), first_unseen(
        "overall_acts", seen_or_home_mask
    )
    top_unseen = posexplode(F.slice(concat(*unseen), 1, count)).alias("at", "act")
    recommendations = (
        patrons.filter(is_complete)
        .withColumn("overall_acts", top_overall)
        .select("cust_id", "home", top_unseen)
        .select(
            "cust_id",
            (col("at") + 1).cast("long").alias("place"),
            "act.performer_id",
            "act.popularity",
            (col("act.scene") == col("home")).alias("at_home"),
        )
    )
    return recommendations, materialize(
        patrons.filter(~is_complete).select("cust_id", "home", "visits")
    )


def _generate_candidates(
    patrons: DataFrame,
    visits: DataFrame,
    buckets: DataFrame,
    pool_members: DataFrame,
    depth: int,
):
    """Return each patron's candidates: the top ``depth / r`` of the unvisited bucket at rank ``r``.

    The next performer of each bucket and the first of the next bucket are included and flagged as
    ``edge``. Every remaining unseen performer in a pool ranks below one of its ``edge`` rows.
    """
    bucket_limit = floor(depth / col("aisle"))
    # The next bucket bounds all later ones, so keep it even if the patron attended its event.
    unvisited_buckets = (
        patrons.withColumn("shelf", _explode_candidate_pools("home"))
        .transform(_join_top_n, buckets.drop("standing"), ["shelf"], lit(depth + 1))
        .withColumn("opened", col("slot") <= depth)
        .join(
            visits.withColumn("opened", lit(True)),
            ["cust_id", "event_id", "opened"],
            "anti",
        )
        .withColumnRenamed("slot", "aisle")
    )
    candidates = _join_top_n(
        unvisited_buckets, pool_members, ["shelf", "event_id"], bucket_limit + 1
    )
    return candidates.withColumn("edge", col("slot") > bucket_limit)


def _ranking_key(in_home_community: Column) -> Column:
    """Build a sort key that orders performers by descending score, then by id."""
    return struct((~in_home_community).alias("away"), "standing")


def _remaining_rank_bounds(candidates: DataFrame) -> DataFrame:
    """For each patron with performers left to search, return a ranking key that beats them all.

    The global pool only bounds other communities, since the home community has its own pool.
    """
    rank_bound = F.min(_ranking_key(col("shelf.scene").isNotNull()))
    return candidates.filter("edge").groupBy("cust_id").agg(rank_bound.alias("horizon"))


def _filter_unseen_candidates(
    candidates: DataFrame, visits: DataFrame, event_bookings: DataFrame
) -> DataFrame:
    """Drop candidates who performed at an event that the patron attended.

    Each pair is checked via the patron's visits or the performer's bookings, whichever are fewer.
    """
    join_keys = ["cust_id", "performer_id"]
    has_fewer_visits = col("visits") <= col("gigs")
    seen_dfs = [
        candidates.filter(has_fewer_visits)
        .join(visits, "cust_id")
        .join(event_bookings, event_bookings.columns, "semi"),
        candidates.filter(~has_fewer_visits)
        .join(event_bookings, "performer_id")
        .join(visits, visits.columns, "semi"),
    ]
    return candidates.join(union_all(seen_dfs), join_keys, "left_anti")


def _find_incomplete_patrons(
    patrons: DataFrame, confirmed: DataFrame, count: int
) -> DataFrame:
    """Return the patrons with fewer than ``count`` rows in ``confirmed``."""
    complete_patrons = (
        confirmed.groupBy("cust_id").count().filter(col("count") >= count)
    )
    return materialize(patrons.join(complete_patrons, "cust_id", "left_anti"))


def _recommend_by_expanding_search(
    patrons: DataFrame,
    visits: DataFrame,
    event_bookings: DataFrame,
    performers: DataFrame,
    num_performers: int,
    count: int,
) -> DataFrame:
    """Recommend performers by increasing the search depth until each patron's result is final.

    ``patrons`` must not be empty.
    """
    (buckets, pool_members), patron_visits = run_concurrently(
        visits.sparkSession,
        lambda: _build_candidate_pools(performers),
        lambda: materialize(visits.join(patrons, "cust_id", "semi")),
    )
    depth, unseen_dfs = 2 * count, []
    while not patrons.isEmpty():
        # Once the depth covers every bucket, read all buckets in full so no rank bound remains.
        effective_depth = depth * depth if depth >= num_performers else depth
        raw_candidates = materialize(
            _generate_candidates(
                patrons, patron_visits, buckets, pool_members, effective_depth
            )
        )
        candidates, rank_bounds = map_concurrently(
            visits.sparkSession,
            materialize,
            [
                _select_candidate_columns(raw_candidates).distinct(),
                _remaining_rank_bounds(raw_candidates),
            ],
        )
        unseen_dfs.append(
            materialize(
                _filter_unseen_candidates(candidates, patron_visits, event_bookings)
            )
        )
        within_bound = _ranking_key(col("at_home")) <= col("horizon")
        confirmed = unseen_dfs[-1].join(rank_bounds, "cust_id").filter(within_bound)
        patrons = _find_incomplete_patrons(
            patrons.join(rank_bounds, "cust_id", "semi"), confirmed, count
        )
        depth *= _DEPTH_GROWTH_FACTOR
    order_by = [desc("at_home"), "standing"]
    return top_n_per_group(
        union_all(unseen_dfs).distinct(), ["cust_id"], order_by, count, "place"
    )


def recommend(visits: DataFrame, event_bookings: DataFrame, count: int) -> DataFrame:
    """Return each patron's ``count`` highest-scoring performers among those seen only by others.

    ``visits`` holds distinct ``cust_id, event_id`` pairs and ``event_bookings`` holds distinct
    ``performer_id, event_id`` pairs.
    """
    communities = assign_communities(
        event_bookings.select("performer_id").distinct(), event_bookings
    )
    community_bookings = materialize(
        attach(event_bookings, communities, "performer_id").select(
            "performer_id", "event_id", col("community_id").alias("scene")
        )
    )
    events = _build_event_profiles(visits, community_bookings)
    (performers, num_performers), patrons = run_concurrently(
        visits.sparkSession,
        lambda: _rank_performers(community_bookings, events),
        lambda: _build_patron_profiles(visits, events),
    )
    top_performers = _get_top_performers(performers)
    patrons = _add_seen_masks(patrons, visits, event_bookings, top_performers)
    recommendations, remaining_patrons = _recommend_from_favourites(
        patrons, top_performers, num_performers, count
    )
    if not remaining_patrons.isEmpty():
        search_results = _recommend_by_expanding_search(
            remaining_patrons, visits, event_bookings, performers, num_performers, count
        )
        recommendations = recommendations.unionByName(
            search_results.select(*recommendations.columns)
        )

    scale = top_performers.select(F.max("popularity") + 1).scalar()
    score = col("at_home").cast("int") + col("popularity") / scale
    return recommendations.select(
        "cust_id", "place", "performer_id", score.alias("score")
    )


def recommend_performers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = policy.TRAINING_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend to each patron ``count`` performers that only others saw before ``cutoff``.

    Training uses only events that began before the cutoff. Every patron who saw a performer in
    that period gets a full list unless too few performers remain. The result is written to the
    ``recommendation`` table.
    """
    tables = open_tables(spark, source)
    training_events = tables["live_event"].filter(col("begin_date") < cutoff)
    visits = event_buyers(tables, training_events).join(
        tables["patron"], "cust_id", "left_semi"
    )
    inputs = [
        visits.select("cust_id", "event_id"),
        bookings(tables.replacing(live_event=training_events)),
    ]
    recommendations = recommend(*map_concurrently(spark, materialize, inputs), count)
    return Warehouse(spark, out_dir).table("recommendation").replace(recommendations)
