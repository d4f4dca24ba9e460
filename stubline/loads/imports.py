"""Import the extracts as the 17 tables of the ticketing model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, lit

from stubline.operators.joins import union_all
from stubline.session import map_concurrently
from stubline.sources.model import MODEL_EXTRACTS, MODEL_TABLES, model_table
from stubline.sources.tables import Source, open_tables
from stubline.sources.views import publish_view
from stubline.sources.warehouse import Warehouse


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    has_nulls = greatest(*(col(column).isNull() for column in df.columns))
    return df.select(
        lit(name).alias("table_name"),
        count("*").alias("num_rows"),
        count_distinct(df.columns[0]).alias("num_keys"),
        count_if(has_nulls).alias("num_incomplete"),
    )


def import_ticketing_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the extracts as the 17 tables of the ticketing model and profile each table.

    Nothing is written unless every extract has its declared columns. Values are copied unchanged,
    each table is published as a view of the same name, and a rerun overwrites the tables.
    """
    tables = open_tables(spark, source)
    tables.check_schemas(*MODEL_EXTRACTS)
    warehouse = Warehouse(spark, out_dir)

    def import_table(name: str) -> DataFrame:
        stored_df = warehouse.table(name).replace(model_table(tables, name))
        return _profile_table(name, publish_view(tables, name, lambda _: stored_df))

    return union_all(map_concurrently(spark, import_table, MODEL_TABLES))
