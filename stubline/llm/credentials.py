"""Detect secrets and use their provenance to distinguish live credentials from examples.

A tutorial key appears in many owners' repositories, while a leaked key is limited to one owner,
however often they copy it. Distinct repositories and owners are therefore counted per candidate
digest across the corpus. Only digests are shuffled or returned, never plaintext secrets. The scan
uses only built-in Spark expressions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stubline.llm.corpus import document_key, let, sanitized_text
from stubline.operators.joins import attach
from stubline.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is the secret, which must be at least ``min_length`` long."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Matches of these patterns are always reported, with their verdict.
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Matches of these patterns are reported only if the corpus-wide scan classifies them as live.
EXTRA_SECRET_PATTERNS = (
    SecretPattern(
        "vendor",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretPattern("url", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=6),
    SecretPattern(
        "private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{64,}+)-----END", group=1
    ),
)

SECRET_PATTERNS = BASE_SECRET_PATTERNS + EXTRA_SECRET_PATTERNS

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)
_MIXED_CHARACTERS_PATTERN = r"(?s)^(?:(?=.*[0-9])(?=.*[A-Za-z])|(?=.+[A-Z])(?=.*[a-z]))"
_MIN_DISTINCT_CHARACTERS = 6


def _is_likely_secret(secret: Column) -> Column:
    has_enough_distinct = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike(_MIXED_CHARACTERS_PATTERN)
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct
    )


def _matches(rule_index: int, rule: SecretPattern) -> Column:
    """Return each match of ``rule`` in ``text`` with its gap to the previous one; null if none."""

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        secret = regexp_extract(match, rule.pattern, rule.group)
        return struct(
            lit(rule_index).alias("kind_number"),
            index.alias("serial"),
            length(gaps[index]).alias("gap"),
            length(match).alias("length"),
            (length(secret) >= rule.min_length).alias("long_enough"),
            sha2(secret, 256).alias("digest"),
            _is_likely_secret(secret).alias("looks_live"),
        )

    def build_match_array(matches: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            return transform(
                matches, lambda match, index: build_match_struct(match, index, gaps)
            )

        return when(size(matches) > 0, let(split("text", rule.pattern), with_gaps))

    return let(regexp_extract_all("text", lit(rule.pattern), 0), build_match_array)


def _provenance_struct(repository: str, owner: str) -> Column:
    fields = (
        document_key(),
        col(repository).alias("repository"),
        col(owner).alias("owner"),
    )
    return struct(*fields).alias("holder")


def _find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    matches = array(
        *(_matches(index, rule) for index, rule in enumerate(SECRET_PATTERNS))
    )
    match_window = Window.partitionBy("holder", "kind_number").orderBy("serial")
    return (
        docs.select(_provenance_struct(repository, owner), sanitized_text())
        .select("holder", inline(flatten(array_compact(matches))))
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .withColumn("start", col("end") - col("length"))
        .filter("long_enough")
        .select("holder", "kind_number", "start", "end", "digest", "looks_live")
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per digest, pre-aggregating before each shuffle."""
    return (
        candidates.select("digest", "holder.owner", "holder.repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    min_owners: int = 3,
    min_repositories: int = 5
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (sorted by start, then kind) for every row of ``docs``.

    ``repository`` and ``owner`` name the provenance columns. Each secret has the ``kind``,
    ``start`` and exclusive ``end`` (in code points) of the full match, the SHA-256 ``digest`` of
    its value, that value's ``n_repositories`` and ``n_owners``, and a ``verdict``:

    * ``example``, if it appears across at least ``min_owners`` and ``min_repositories``;
    * ``placeholder``, if it has too little character diversity or matches a placeholder pattern;
    * ``live`` otherwise.

    Null text yields no secrets. A null owner or repository counts as one distinct value. Duplicate
    rows get the same result and do not affect the counts.
    """
    candidates = materialize(_find_candidates(docs, repository, owner))
    is_example = (col("n_owners") >= min_owners) & (
        col("n_repositories") >= min_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    kind = lit([rule.name for rule in SECRET_PATTERNS])[col("kind_number")].alias(
        "kind"
    )
    secret = struct(
        kind, "start", "end", "digest", "n_repositories", "n_owners", "verdict"
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "kind_number", secret.alias("secret")))
    )
    secrets_by_doc = (
        attach(candidates, _count_repositories_and_owners(candidates), "digest")
        .withColumn("verdict", verdict)
        .filter(
            (col("kind_number") < len(BASE_SECRET_PATTERNS))
            | (col("verdict") == "live")
        )
        .groupBy("holder")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    return attach(
        docs.select(_provenance_struct(repository, owner)),
        secrets_by_doc,
        "holder",
        "left",
    ).select("holder.key.doc_id", coalesce("secrets", array()).alias("secrets"))
