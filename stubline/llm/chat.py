"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. In roles and texts,
backslashes are doubled and markers get a backslash after their ``<``. This escaping prevents turn
injection and is reversible.

Windows are assigned from prefix sums of the turns' token counts, avoiding a sequential scan. Each
conversation is covered by sliding token ranges as wide as the budget, overlapping by the share
reserved for history. A turn is assigned to the first range that contains its end, or to its own
window if it starts before that range. Planning runs on turn metadata without the texts and uses
only built-in Spark expressions.

The texts are then shuffled once, by conversation and by the *section* containing their windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    instr,
    length,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from stubline.llm.corpus import sanitized_text
from stubline.operators.joins import attach
from stubline.operators.running import with_prefix_sums
from stubline.sources.scratch import materialize

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn token overhead: three markers and the role.
TEMPLATE_TOKENS = 4

# A section groups the windows that start within the same block of this many turns.
SECTION_TURNS = 4096


def escape(text: Column) -> Column:
    """Escape backslashes and template markers in ``text``."""
    return regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens() -> Column:
    """Estimate the token count of ``text`` by counting words and punctuation marks."""
    return regexp_count(sanitized_text(), lit(r"(?U)\w+|\S"))


def _turn_key() -> Column:
    """Build the key used to identify and sort turns during window planning."""
    return struct(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        length(sanitized_text()).alias("length"),
        unhex(md5(sanitized_text())).alias("digest"),
    ).alias("key")


def _section_number(position_col: str) -> Column:
    return floor(col(position_col) / SECTION_TURNS)


def _with_turn_positions(conversations: DataFrame, tokens: Column) -> DataFrame:
    """Return each turn with its ``position``, token ``offset`` and the ``system`` token count."""
    tokens = greatest(tokens.cast("long"), lit(0)) + TEMPLATE_TOKENS
    conversation = struct("conv_id").alias("conversation")
    turns = materialize(
        conversations.select(conversation, _turn_key(), tokens.alias("tokens"))
    )
    block = _section_number("key.turn")
    order_by = ["key", "tokens"]
    increments = {"position": lit(1), "offset": col("tokens")}
    indexed_turns = materialize(
        with_prefix_sums(turns, col("conversation"), block, order_by, **increments)
    )
    system_turns = indexed_turns.filter(
        (col("position") == 0) & (col("key.role") == SYSTEM)
    )
    system_tokens = system_turns.select("conversation", col("tokens").alias("system"))
    return indexed_turns.join(system_tokens, "conversation", "left").fillna(
        0, ["system"]
    )


def _window_number(budget: int, history_share: float) -> Column:
    capacity = greatest(budget - col("system"), lit(1))
    stride = capacity - floor(capacity * history_share)
    start = col("offset") - col("system")
    first_range = greatest(ceil((start + col("tokens") - capacity) / stride), lit(0))
    starts_before_range = (start < first_range * stride).cast("int")
    return when(start <= 0, 0).otherwise(2 * first_range - starts_before_range)


def _select_context_turns(
    turns: DataFrame, budget: int, history_turns: int
) -> DataFrame:
    """Select the system turn and the history turns that fit, for each window after the first."""
    first_position = col("first")
    history_positions = F.slice(
        sequence(first_position, first_position - history_turns), 2, history_turns
    )
    candidates = (
        turns.groupBy("conversation", "window")
        .agg(
            F.min("position").alias("first"),
            F.max(expr("offset + tokens")).alias("end"),
        )
        .filter(first_position > 0)
        .withColumn("position", explode(array_union(history_positions, array(lit(0)))))
    )
    is_system = (col("position") == 0) & (col("key.role") == SYSTEM)
    is_recent = col("position") >= first_position - history_turns
    fits_budget = col("system") + col("end") - col("offset") <= budget
    return (
        candidates.join(turns.drop("window"), ["conversation", "position"])
        .filter(is_system | (is_recent & fits_budget))
        .select(*turns.columns, "first")
    )


def _plan_windows(turns: DataFrame, budget: int, history_turns: int) -> DataFrame:
    """Return one row per turn per ``window``, with its ``section`` and a ``new`` flag."""
    first_position = F.min("position").over(
        Window.partitionBy("conversation", "window")
    )
    return materialize(
        turns.withColumn("first", first_position)
        .unionByName(_select_context_turns(turns, budget, history_turns))
        .withColumns(
            {
                "section": _section_number("first"),
                "new": col("position") >= col("first"),
            }
        )
        .select("key", "section", "window", "position", "tokens", "new")
    )


def _with_texts(plan: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add each turn's ``text`` to ``plan`` and partition by ``conv_id`` and ``section``.

    When turns are numbered consecutively, the section is derived from the turn number. Exceptions,
    such as history from the previous section, are looked up in the plan.
    """
    texts = conversations.select(_turn_key(), sanitized_text())
    default_section = _section_number("key.turn")
    lookup_keys = materialize(
        plan.filter(~default_section.eqNullSafe(col("section")))
        .select("key")
        .distinct()
    )
    section_lookup = (
        plan.join(lookup_keys, "key", "semi").select("key", "section").distinct()
    )
    remapped_texts = attach(
        section_lookup,
        texts.join(lookup_keys, "key", "semi").dropDuplicates(["key"]),
        "key",
    )
    direct_texts = texts.join(lookup_keys, "key", "anti").withColumn(
        "section", default_section
    )
    text = F.max("text").over(Window.partitionBy("conv_id", "section", "key"))
    return (
        plan.unionByName(
            direct_texts.unionByName(remapped_texts), allowMissingColumns=True
        )
        .withColumn("conv_id", col("key.conv_id"))
        .repartition("conv_id", "section")
        .withColumn("text", text)
        .filter(col("window").isNotNull())
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_end = acc.done + length(turn.written)
        start = acc.done + instr(turn.written, TEXT) + (len(TEXT) - 1)
        span = struct(start.alias("start"), (turn_end - len(CLOSE)).alias("end"))
        spans = when(turn.target, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(turn_end.alias("done"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("done"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def format_windows(
    conversations: DataFrame,
    *,
    budget: int = 1024,
    history_turns: int = 2,
    history_share: float = 0.25,
    tokens: Column | None = None,
) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows into windows of whole turns within ``budget``.

    Returns ``conv_id`` and ``section`` (the partition keys), ``first_turn`` (zero-based position of
    the first new turn), ``n_repeated`` (number of context turns before it), ``n_tokens``, ``text``
    and ``loss_spans`` (``start, end`` in code points). Every turn is new in exactly one window, and
    the loss mask covers only new assistant texts. Later windows repeat a leading system turn and up
    to ``history_turns`` earlier turns, for which ``history_share`` of the budget is reserved.
    ``tokens`` is each row's token count and defaults to :func:`estimated_tokens`.

    Text is never truncated: an oversized turn gets a window whose ``n_tokens`` exceeds the budget.
    A null text or role is treated as empty. Rows with duplicate turn numbers are all kept, ordered
    by role, length and MD5, and null turn numbers sort last. Rows with a null ``conv_id`` form one
    conversation.
    """
    if budget < 1 or history_turns < 0 or not 0 <= history_share < 1:
        raise ValueError(
            "need budget >= 1, history_turns >= 0 and 0 <= history_share < 1"
        )
    turns = _with_turn_positions(
        conversations, estimated_tokens() if tokens is None else tokens
    )
    turns = turns.withColumn("window", _window_number(budget, history_share))
    role = escape(col("key.role"))
    text = escape(col("text"))
    turn = struct(
        "position",
        concat(lit(OPEN), role, lit(TEXT), text, lit(CLOSE)).alias("written"),
        (col("new") & (col("key.role") == ASSISTANT)).alias("target"),
    )
    return (
        _with_texts(_plan_windows(turns, budget, history_turns), conversations)
        .groupBy("conv_id", "section", "window")
        .agg(
            F.min(when(col("new"), col("position"))).alias("first_turn"),
            count_if(~col("new")).alias("n_repeated"),
            F.sum("tokens").alias("n_tokens"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .select(
            "conv_id",
            "section",
            "first_turn",
            "n_repeated",
            "n_tokens",
            array_join("turns.written", "").alias("text"),
            _loss_spans(col("turns")).alias("loss_spans"),
        )
    )


def parse_new_turns() -> Column:
    """Parse a window's text into the unescaped ``role, text`` of its new turns."""
    rendered_turns = split("text", CLOSE)
    n_new = size(rendered_turns) - 1 - col("n_repeated")

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT, 1), lit(len(OPEN) + 1))
        text = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(F.slice(rendered_turns, col("n_repeated") + 1, n_new), parse_turn)


def extract_loss_texts() -> Column:
    """Extract the unescaped texts covered by a window's loss mask."""
    return transform(
        "loss_spans",
        lambda span: unescape(substr("text", span.start + 1, span.end - span.start)),
    )
