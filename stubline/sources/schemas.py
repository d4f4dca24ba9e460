"""Schemas for the extracts and the foreign keys between them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DAY = DateType()
MOMENT = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column is the table's id. It is never null, and unique except in the two log tables.
SCHEMAS = {
    "code_list": _table(code_id=LONG, code_kind=TEXT, code_name=TEXT),
    "performer": _table(performer_id=LONG, performer_type_id=LONG, performer_name=TEXT),
    "live_event": _table(event_id=LONG, event_name=TEXT, begin_date=DAY, end_date=DAY),
    "performance": _table(
        performance_id=LONG,
        event_id=LONG,
        performer_id=LONG,
        stage_id=LONG,
        start_us=LONG,
        end_us=LONG,
    ),
    "gig": _table(gig_id=LONG, event_id=LONG, role_id=LONG),
    "ticket_seller": _table(
        ticket_seller_id=LONG, ticket_seller_name=TEXT, ticket_seller_country=TEXT
    ),
    "event_seller": _table(event_seller_id=LONG, ticket_seller_id=LONG, event_id=LONG),
    "patron": _table(
        cust_id=LONG, cust_fname=TEXT, cust_lname=TEXT, cust_dob=DAY, gender_id=LONG
    ),
    "ticket_order": _table(order_id=LONG, cust_id=LONG, fee_id=LONG, ordered_at=MOMENT),
    "ticket": _table(
        ticket_id=LONG, order_id=LONG, event_seller_id=LONG, issued_at=MOMENT
    ),
    "incident_log": _table(
        incident_id=LONG, incident_type_id=LONG, ticket_id=LONG, reported_at=MOMENT
    ),
    "load_request": _table(
        request_id=LONG,
        batch_id=LONG,
        requested_at=MOMENT,
        request_kind=TEXT,
        performer_type_name=TEXT,
        performer_name=TEXT,
        event_name=TEXT,
        stage_name=TEXT,
        start_time=TEXT,
        end_time=TEXT,
        begin_date=TEXT,
        end_date=TEXT,
        ticket_seller_name=TEXT,
        ticket_seller_country=TEXT,
        cust_id=LONG,
        fee_id=LONG,
        order_id=LONG,
        event_seller_id=LONG,
    ),
}

# The six lookup tables stored in ``code_list``: kind -> (id column, name column).
CODE_KINDS = {
    "performer_type": ("performer_type_id", "performer_type_name"),
    "stage": ("stage_id", "stage_name"),
    "fee": ("fee_id", "fee_name"),
    "gender": ("gender_id", "gender_name"),
    "staff_role": ("role_id", "role_name"),
    "incident_type": ("incident_type_id", "incident_type_name"),
}

# Each foreign key is named after its parent's id column. Values may be null or orphaned.
FOREIGN_KEYS = {
    "performer": ("performer_type_id",),
    "performance": ("event_id", "performer_id", "stage_id"),
    "gig": ("event_id", "role_id"),
    "event_seller": ("ticket_seller_id", "event_id"),
    "patron": ("gender_id",),
    "ticket_order": ("cust_id", "fee_id"),
    "ticket": ("order_id", "event_seller_id"),
    "incident_log": ("incident_type_id", "ticket_id"),
}


def id_column(table: str) -> str:
    """Return the name of a table's id column."""
    return SCHEMAS[table].names[0]


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """Return an error message for each declared column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    return [
        f"{table}.{field.name}: expected {field.dataType.simpleString()}, "
        f"found {actual_types.get(field.name, 'no such column')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
