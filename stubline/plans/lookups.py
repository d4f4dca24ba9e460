"""The six natural-key lookups that resolve request fields to the ids of stored rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stubline.sources.schemas import CODE_KINDS
from stubline.sources.tables import Tables


class LookupSpec(NamedTuple):
    """A lookup of ``id_name`` in ``table`` by ``key``. Requests use the same key column names."""

    table: str
    key: tuple[str, ...]
    id_name: str

    def stored(self, tables: Tables) -> DataFrame:
        """Return the table or code list that this lookup matches against."""
        return (
            tables.codes(self.table) if self.table in CODE_KINDS else tables[self.table]
        )


PERFORMER_TYPE = LookupSpec(
    "performer_type", ("performer_type_name",), "performer_type_id"
)
STAGE = LookupSpec("stage", ("stage_name",), "stage_id")
PERFORMER = LookupSpec("performer", ("performer_name",), "performer_id")
EVENT = LookupSpec("live_event", ("event_name",), "event_id")
EVENT_BY_DATES = LookupSpec(
    "live_event", ("event_name", "begin_date", "end_date"), "event_id"
)
SELLER = LookupSpec(
    "ticket_seller", ("ticket_seller_name", "ticket_seller_country"), "ticket_seller_id"
)

LOOKUPS = {
    "performer_type": PERFORMER_TYPE,
    "stage": STAGE,
    "performer": PERFORMER,
    "event": EVENT,
    "event_dates": EVENT_BY_DATES,
    "seller": SELLER,
}
