"""Apply each request to a working copy exactly once, using a write-ahead journal.

A load first writes the outcome of all its requests, including new ids, to ``request_journal``.
It then copies the rejected requests to ``rejected_request`` and finally the accepted ones to their
target table. If it fails before the journal commit, nothing has changed; if it fails after, the
next load completes the remaining writes. Only rejected requests are revalidated, and only on
retry. Each request kind is validated by a single rule for the lifetime of a working copy.
"""

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from stubline.loads.requests import (
    ENVELOPE_COLUMNS,
    REQUEST_KINDS,
    select_rejects,
    is_accepted,
    parse_requests,
)
from stubline.loads.rulebook import LoadRule
from stubline.operators.joins import union_all
from stubline.operators.keys import with_surrogate_ids
from stubline.session import map_concurrently
from stubline.sources.schemas import DAY, LONG, SCHEMAS, TEXT, id_column
from stubline.sources.scratch import output_folder
from stubline.sources.tables import Source, open_tables
from stubline.sources.warehouse import DELETED, WorkingCopy

_LOG_SCHEMA = SCHEMAS["load_request"]
_TABLE_FIELDS = {
    field.name: field
    for kind in REQUEST_KINDS.values()
    for field in SCHEMAS[kind.table]
}
_JOURNAL_SCHEMA = StructType(
    [
        *(_LOG_SCHEMA[name] for name in ENVELOPE_COLUMNS),
        *_TABLE_FIELDS.values(),
        StructField("num_security", LONG),
        StructField("barred_seller_id", LONG),
        StructField("rule", TEXT),
        StructField("as_of", DAY),
        StructField("first_reason", TEXT),
        StructField("reason", TEXT),
        StructField(
            "sent",
            StructType(
                [field for field in _LOG_SCHEMA if field.name not in ENVELOPE_COLUMNS]
            ),
        ),
    ]
)
_REJECTS_SCHEMA = StructType([*_LOG_SCHEMA, StructField("reason", TEXT)])


class LoadRejectedError(ValueError):
    """Raised when an all-or-none load contains a rejected request. Nothing is written."""


class RuleConflictError(ValueError):
    """Raised when a working copy has already processed a request kind with a different rule."""


def assign_accepted_ids(
    validated: DataFrame, kind: str, used_ids: DataFrame
) -> DataFrame:
    """Build journal rows for ``validated`` requests, giving accepted ones ids above ``used_ids``."""
    entries = validated.select(
        [name for name in validated.columns if name in _JOURNAL_SCHEMA.names]
    )
    entries = entries.withColumn("sent", when(~is_accepted(), col("sent")))
    return with_surrogate_ids(
        entries,
        used_ids,
        id_column(REQUEST_KINDS[kind].table),
        "request_id",
        is_accepted(),
    )


class Journal:
    """Write-ahead log of the requests a working copy has processed and their outcomes."""

    def __init__(self, working_copy: WorkingCopy):
        self.copy = working_copy
        self._entries = working_copy.warehouse.table(
            "request_journal", _JOURNAL_SCHEMA, ["request_id"]
        )
        self._rejects = working_copy.warehouse.table(
            "rejected_request", _REJECTS_SCHEMA, ["request_id"]
        )

    def outcomes(self, *kinds: str) -> DataFrame:
        """Return one row per recorded request of the given kinds, with its target table's columns."""
        return self._entries.read().filter(col("request_kind").isin(*kinds))

    def rejects(self) -> DataFrame:
        """Return currently rejected requests with their original payload and latest ``reason``."""
        return self._rejects.read()

    def rule_of(self, kind: str) -> str | None:
        """Return the name of the rule that has processed this request kind, or None."""
        label_parts = (commit.label.split(".") for commit in self._entries.commits())
        return next(
            (rule_name for rule_name, *kinds, _ in label_parts if kind in kinds), None
        )

    def unseen(
        self, request_log: DataFrame, rule_name: str, *kinds: str
    ) -> DataFrame | None:
        """Return unprocessed requests of the given kinds, or None if earlier loads covered them all."""
        previous_rules = {
            kind: previous_rule
            for kind in kinds
            if (previous_rule := self.rule_of(kind))
        }
        for kind, previous_rule in previous_rules.items():
            if previous_rule != rule_name:
                raise RuleConflictError(
                    f"the {kind} requests of this working copy were decided by the rule "
                    f"{previous_rule}, not {rule_name}; load them into another working copy"
                )
        requests = request_log.filter(col("request_kind").isin(*kinds))
        if not previous_rules:
            return requests
        # Filter to these ids first to avoid shuffling a large journal for a small batch.
        processed = self._entries.read(only=requests.select("request_id").distinct())
        pending = requests.join(processed, "request_id", "left_anti")
        return None if pending.isEmpty() else pending

    def load(
        self,
        rule: LoadRule,
        request_log: DataFrame | None = None,
        *,
        all_or_none: bool = False,
    ) -> DataFrame:
        """Validate and apply new requests of the rule's kind; return all outcomes for that kind.

        With ``all_or_none``, any rejected request raises :class:`LoadRejectedError` instead.
        """
        kind = rule.kind
        pending = self.unseen(
            self.copy["load_request"] if request_log is None else request_log,
            rule.name,
            kind,
        )
        if pending is not None:
            validated = rule.decide(parse_requests(pending, kind), self.copy)
            entries = assign_accepted_ids(
                validated, kind, self.copy[REQUEST_KINDS[kind].table]
            )
            if all_or_none and (
                first_reject := select_rejects(entries).orderBy("request_id").first()
            ):
                raise LoadRejectedError(
                    f"request {first_reject.request_id}: {first_reject.reason}"
                )
            self.record({kind: entries}, rule.name, rule.as_of)
        return self.outcomes(kind)

    def retry(self, rule: LoadRule) -> None:
        """Revalidate the rule's currently rejected requests and record any changed outcomes."""
        kind = rule.kind
        previous_rejects = self.outcomes(kind).filter(~is_accepted())
        changed = (
            rule.decide(parse_requests(self.rejects(), kind), self.copy)
            .join(
                previous_rejects.selectExpr(
                    "request_id", "first_reason", "reason AS was"
                ),
                "request_id",
            )
            .filter(~col("reason").eqNullSafe(col("was")))
        )
        entries = assign_accepted_ids(
            changed, kind, self.copy[REQUEST_KINDS[kind].table]
        )
        self._entries.upsert(
            *_prepare_journal_write({kind: entries}, rule.name, rule.as_of)
        )
        self.catch_up()

    def record(
        self, entries: Mapping[str, DataFrame], rule_name: str, as_of: date | None
    ) -> None:
        """Commit the journal rows of one or more kinds in a single write, then apply them."""
        rows, label = _prepare_journal_write(entries, rule_name, as_of)
        self._entries.append(rows.withColumn("first_reason", col("reason")), label)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply any outstanding writes from the latest journal commit to the tables."""
        commits = self._entries.commits()
        if not commits:
            return
        label = commits[-1].label
        entries = self._entries.read_commit(label)

        def append_accepted(kind: str) -> None:
            table = REQUEST_KINDS[kind].table
            accepted = entries.filter((col("request_kind") == kind) & is_accepted())
            self.copy.stored(table).append(accepted.select(SCHEMAS[table].names), label)

        if commits[-1].mode == "append":
            self._rejects.append(select_rejects(entries), label)
        else:
            retried = entries.select(
                *ENVELOPE_COLUMNS, "sent.*", "reason", is_accepted().alias(DELETED)
            )
            self._rejects.upsert(retried, label)
        map_concurrently(self.copy.spark, append_accepted, label.split(".")[1:-1])


def _prepare_journal_write(
    entries: Mapping[str, DataFrame], rule_name: str, as_of: date | None
) -> tuple:
    """Return the rows for one journal commit and its label, ``<rule>.<kinds...>.<uuid>``."""
    audit_cols = {"rule": lit(rule_name), "as_of": lit(as_of).cast("date")}
    rows = union_all(entries.values(), fill_missing=True).withColumns(audit_cols)
    return rows, ".".join([rule_name, *entries, uuid4().hex])


def open_journal(spark: SparkSession, source: Source, out_dir: str | None) -> Journal:
    """Open the journal of the job's working copy and complete any interrupted load.

    If ``source`` is a working copy, it is modified in place unless ``out_dir`` is another folder.
    """
    in_place = isinstance(source, WorkingCopy) and (
        out_dir is None
        or source.warehouse.folder.is_same_as(output_folder(spark, out_dir))
    )
    journal = Journal(
        source if in_place else WorkingCopy(open_tables(spark, source), out_dir)
    )
    journal.catch_up()
    return journal
