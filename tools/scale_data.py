"""Builds a larger, optionally skewed, copy of the ticketing tables for scale testing.

    python -m tools.scale_data SOURCE TARGET COPIES [--hot]

Each copy gets its own range of ids and its own names. With ``--hot``, each column in
``HOT_KEY_COLUMNS`` is set to a single hot key in about a third of its non-null rows.
"""

import argparse
from pathlib import Path

import duckdb

ID_STRIDE = 1_000_000
FILES_PER_TABLE = 16
CODE_COLUMNS = {
    "performer_type_id",
    "stage_id",
    "fee_id",
    "gender_id",
    "role_id",
    "incident_type_id",
}
NAME_COLUMNS = {"performer_name", "event_name", "ticket_seller_name", "cust_fname"}
HOT_KEY_COLUMNS = {
    "performer": (),
    "live_event": ("event_name",),
    "performance": ("event_id", "performer_id"),
    "gig": ("event_id",),
    "ticket_seller": ("ticket_seller_country",),
    "event_seller": ("ticket_seller_id", "event_id"),
    "patron": ("cust_fname", "cust_dob"),
    "ticket_order": ("cust_id",),
    "ticket": ("order_id", "event_seller_id"),
    "incident_log": ("incident_id",),
    "load_request": ("batch_id", "event_name", "performer_name", "cust_id", "order_id"),
}
PARENT_TABLES = {
    "event_id": "live_event",
    "event_name": "live_event",
    "performer_id": "performer",
    "performer_name": "performer",
    "ticket_seller_id": "ticket_seller",
    "cust_id": "patron",
    "order_id": "ticket_order",
    "event_seller_id": "event_seller",
}


def column_sql(source: Path, table: str, id_column: str, column: str, hot: bool) -> str:
    expr = column
    if column.endswith("_id") and column not in CODE_COLUMNS:
        expr = f"{column} + copy * {ID_STRIDE}"
    elif column in NAME_COLUMNS:
        expr = f"if(copy = 0, '', left(md5(copy::TEXT), 4)) || {column}"
    if hot and column in HOT_KEY_COLUMNS[table]:
        parent_path = source / f"{PARENT_TABLES.get(column, table)}.parquet"
        hot_key = (
            f"(SELECT {column} FROM '{parent_path}' WHERE {column} IS NOT NULL LIMIT 1)"
        )
        salt = "" if table == "patron" else column
        is_sampled = (
            f"md5_number_lower(concat({id_column}, ':', copy, '{salt}')) % 3 = 0"
        )
        expr = f"if({column} IS NOT NULL AND {is_sampled}, {hot_key}, {expr})"
    return f"{expr} AS {column}"


def scale(source: Path, target: Path, copies: int, hot: bool) -> None:
    target.mkdir(parents=True)
    duckdb.sql(
        f"COPY (FROM '{source}/code_list.parquet') TO '{target}/code_list.parquet'"
    )
    for table in HOT_KEY_COLUMNS:
        path = source / f"{table}.parquet"
        columns = duckdb.sql(f"FROM '{path}'").columns
        select_list = ", ".join(
            column_sql(source, table, columns[0], col, hot) for col in columns
        )
        table_dir = target / f"{table}.parquet"
        table_dir.mkdir()
        for part in range(min(copies, FILES_PER_TABLE)):
            from_clause = (
                f"'{path}', range({part}, {copies}, {FILES_PER_TABLE}) AS copies(copy)"
            )
            duckdb.sql(
                f"COPY (SELECT {select_list} FROM {from_clause} ORDER BY 1) TO '{table_dir}/{part:03d}.parquet'"
            )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", type=Path, help="folder with one Parquet file per table"
    )
    parser.add_argument("target", type=Path, help="new folder for the larger tables")
    parser.add_argument("copies", type=int)
    parser.add_argument("--hot", action="store_true")
    scale(**vars(parser.parse_args()))
