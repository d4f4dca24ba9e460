"""Conversion between the extracts and the 17 normalized tables of the ticketing model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stubline.operators.joins import union_all
from stubline.sources.schemas import CODE_KINDS, SCHEMAS
from stubline.sources.tables import Tables

# Source extracts for the model, which excludes the request log.
MODEL_EXTRACTS = [table for table in SCHEMAS if table != "load_request"]

MODEL_TABLES = [
    *(table for table in MODEL_EXTRACTS if table not in ("code_list", "incident_log")),
    *CODE_KINDS,
    "incident",
    "incident_ticket",
]


def model_table(tables: Tables, name: str) -> DataFrame:
    """Return a normalized model table by name.

    The model splits the code list by kind, and the incident log into incidents and ticket links.
    """
    if name in CODE_KINDS:
        return tables.codes(name)
    if name == "incident":
        return tables["incident_log"].drop("ticket_id").distinct()
    if name == "incident_ticket":
        return tables["incident_log"].select("incident_id", "ticket_id").dropna()
    return tables[name]


def open_model_tables(spark: SparkSession, read: Callable[[str], DataFrame]) -> Tables:
    """Build a job source from the 17 model tables, which ``read`` loads by name.

    After an import, or for a catalog that contains the model, pass ``spark.table`` as ``read``.
    The incident log has one row per ticket link; unlinked incidents get one row with a null ticket.
    """

    def build_extract(name: str) -> DataFrame:
        if name == "code_list":
            return union_all(
                read(kind)
                .select(id_col, lit(kind), label_col)
                .toDF(*SCHEMAS[name].names)
                for kind, (id_col, label_col) in CODE_KINDS.items()
            )
        if name == "incident_log":
            # Avoid a left join: Spark cannot split skewed partitions on its right side.
            incidents = read("incident")
            links = read("incident_ticket")
            linked_ids = links.select("incident_id").distinct()
            parts = [
                incidents.join(links, "incident_id"),
                incidents.join(linked_ids, "incident_id", "left_anti"),
            ]
            return union_all(parts, fill_missing=True).select(SCHEMAS[name].names)
        return read(name).select(SCHEMAS[name].names)

    return Tables(spark, build_extract)
