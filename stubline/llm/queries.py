"""Per-document reports on a folder of corpus tables, built from each operator's output.

The folder contains ``documents.parquet`` and, for the reports that need them, ``labels.parquet``
and ``benchmark.parquet``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stubline.llm.chat import (
    SECTION_TURNS,
    format_windows,
    extract_loss_texts,
    parse_new_turns,
)
from stubline.llm.corpus import read_table
from stubline.llm.credentials import BASE_SECRET_PATTERNS, scan_secrets
from stubline.llm.decontamination import build_contamination_report
from stubline.llm.mixing import assign_cyclic_weights, plan_mix
from stubline.llm.pii import PATTERNS, find_personal_data, train_tagger
from stubline.llm.quality import evaluate_quality, learn_quality_rules
from stubline.llm.repeats import remove_repeats
from stubline.llm.simhash import find_near_duplicate_groups
from stubline.llm.token_files import read_tokens, write_tokens
from stubline.llm.tokenizing import read_vocabulary
from stubline.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from stubline.sources.scratch import output_folder

SOURCE_WEIGHTS = (5, 2, 1)


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _span_summary(
    base_spans: Column, spans_col: str, kinds: Iterable[str]
) -> list[Column]:
    """Return the per-kind counts and checksum of ``base_spans``, plus all spans as a string."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans_col).alias("spans"),
    ]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def summarize_personal_data(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Count and list each document's PII spans, using a tagger trained on ``examples``."""
    base_spans = F.filter("spans", lambda span: ~span.learned)
    detections = find_personal_data(docs, train_tagger(examples))
    return detections.select("doc_id", *_span_summary(base_spans, "spans", PATTERNS))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without duplicate lines and passages, and the removed spans."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents"))
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.withColumn("removed_chars", removed_chars.cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics, ``kept`` flag and first matching rule."""
    docs = read_table(spark, folder, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def _concat_parts(
    parts: DataFrame, group_keys: list[str], should_hash: Column
) -> DataFrame:
    """Concatenate each group's ``turns`` and ``loss`` in order; hash them where ``should_hash``."""
    text_cols = ("turns", "loss")
    count_cols = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
    sorted_parts = sort_array(collect_list(struct("first_turn", *text_cols)))
    aggregated = parts.groupBy(*group_keys).agg(
        F.min("first_turn").alias("first_turn"),
        *(array_join(sorted_parts[name], "").alias(name) for name in text_cols),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return aggregated.withColumns(
        {
            name: when(should_hash, sha2(name, 256)).otherwise(col(name))
            for name in text_cols
        }
    )


def compute_conversation_checksums(conversations: DataFrame, **options) -> DataFrame:
    """Format ``conversations``, then checksum the turns and loss text parsed from the output.

    A single-section conversation is checksummed in the task that formats it. Partial SHA-256
    digests cannot be combined, so unlike formatting, this collects a longer one into a single row.
    """
    turn_texts = transform(
        parse_new_turns(), lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    windows = (
        format_windows(conversations, **options)
        .withColumns({"said": turn_texts, "loss": array_join(extract_loss_texts(), "")})
        .withColumns(
            {
                "turns": array_join("said", ""),
                "n_turns": size("said"),
                "loss_chars": length("loss"),
                "formatted_chars": length("text"),
                "n_windows": lit(1),
            }
        )
    )
    is_single_section = (col("first_turn") == 0) & (col("n_turns") < SECTION_TURNS)
    sections = _concat_parts(windows, ["conv_id", "section"], is_single_section)
    return _concat_parts(sections, ["conv_id"], ~is_single_section).select(
        "conv_id",
        "n_turns",
        col("turns").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def secret_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list each document's secrets, treating it as a repository owned by its source."""
    docs = read_table(spark, folder, "documents")
    detections = scan_secrets(docs, repository="doc_id", owner="source")
    kinds = [pattern.name for pattern in BASE_SECRET_PATTERNS]
    base_spans = F.filter("secrets", lambda secret: secret.kind.isin(kinds))
    return detections.select(
        "doc_id",
        *_span_summary(base_spans, "secrets", kinds),
        _format_spans(
            F.filter("secrets", lambda secret: secret.verdict == "live")
        ).alias("live_spans"),
        _format_spans(
            F.filter("secrets", lambda secret: secret.verdict == "example")
        ).alias("examples"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document in a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, folder, "documents")
    sampled_words = (col("size") * size("shards")).alias("taken")
    shards = concat_ws(",", "shards").alias("shards")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", shards
    )


def write_and_index_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs``, then read back each row's location and checksum."""
    output_path = (output_folder(docs.sparkSession, out_dir) / "tokens").path
    write_tokens(docs, output_path, read_vocabulary())
    return read_tokens(docs.sparkSession, output_path, with_ids=False)


def token_index(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Run :func:`write_and_index_tokens` on all documents."""
    return write_and_index_tokens(read_table(spark, folder, "documents"), out_dir)


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels that are not :func:`held_out`."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    score = toxicity_model(spark, folder).score()
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
    )
