"""Populate the listing table with random seller and event pairs for load and volume tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubline.functions.draws import uniform_draw
from stubline.loads.journal import open_journal
from stubline.operators.keys import get_max_id, resolve_keys
from stubline.operators.ranking import number_and_count_rows
from stubline.plans import lookups
from stubline.plans.lookups import LookupSpec
from stubline.session import map_concurrently
from stubline.sources.tables import Source, Tables, open_tables

_LISTING_LOOKUPS = {"seller": lookups.SELLER, "event": lookups.EVENT_BY_DATES}


def _build_sampling_frame(
    tables: Tables, entity: str, lookup: LookupSpec
) -> tuple[DataFrame, int]:
    """Return numbered ids, flagged if their natural key resolves uniquely, and the row count."""
    df = lookup.stored(tables)
    resolved = resolve_keys(
        df.withColumnRenamed(lookup.id_name, "id"),
        df,
        lookup.key,
        lookup.id_name,
        "matches",
    )
    candidates = resolved.select(
        col("id").alias(lookup.id_name),
        (col("matches") == 1).alias(f"{entity}_findable"),
    )
    return number_and_count_rows(candidates, [lookup.id_name], f"{entity}_position")


def draw_listings(
    spark: SparkSession, source: Source, *, count: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample pairs of existing sellers and events uniformly with replacement.

    Rows are sampled by position, so id gaps do not matter and the result is deterministic for a
    given seed and input. ``count`` defaults to the number of listings. A pair is ``accepted`` if a
    listing request could reference it, i.e. both natural keys are complete and unambiguous.
    """
    tables = open_tables(spark, source)
    count = tables["event_seller"].count() if count is None else max(count, 0)
    sampling_frames = map_concurrently(
        spark,
        lambda entity: _build_sampling_frame(tables, entity, _LISTING_LOOKUPS[entity]),
        _LISTING_LOOKUPS,
    )
    draws = spark.range(1, count + 1).toDF("draw_no")
    for entity, (candidates, size) in zip(_LISTING_LOOKUPS, sampling_frames):
        position_col = f"{entity}_position"
        draws = draws.withColumn(
            position_col, uniform_draw("draw_no", max(size, 1), seed, entity)
        )
        draws = draws.join(candidates, position_col)
    accepted = col("seller_findable") & col("event_findable")
    return draws.select(
        "draw_no", "ticket_seller_id", "event_id", accepted.alias("accepted")
    )


def sample_event_sellers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample random seller and event pairs and append the accepted ones as listings.

    The draws are saved to ``listing_draw``. Each ``seed`` is applied at most once per working copy.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    label = f"seed_{seed}"
    draws = draw_listings(spark, working_copy, count=count, seed=seed)
    draws = working_copy.warehouse.table("listing_draw").replace(draws, label)
    listing_id = get_max_id(working_copy["event_seller"], "event_seller_id") + col(
        "draw_no"
    )
    listings = draws.filter("accepted").select(
        listing_id.alias("event_seller_id"), "ticket_seller_id", "event_id"
    )
    working_copy.stored("event_seller").append(listings, label)
    return draws
