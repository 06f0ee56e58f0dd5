"""Format conversations as chat-template training windows with a loss mask, in pure Spark SQL.

A turn is rendered as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.
Within the text, ``<|`` is escaped as ``<\\|``, and any existing ``<\\|`` gains another backslash.
This prevents marker injection, leaves other text unchanged, and is reversible.

Window boundaries are computed from prefix sums of a conversation's token counts. Short
conversations are collected into one row along with their texts. For long conversations, only the
prefix sums are collected; the texts are then joined to the windows, which distributes them across
tasks. Both paths produce the same windows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from ferryline.frames import checkpoint_with_metrics
from ferryline.operators.joins import null_safe_semi_join, null_safe_anti_join
from ferryline.operators.ordering import with_running_aggregates, sum_before

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# Conversations with more turns than this use the long-conversation path.
GATHERED_TURNS = 256
# Template overhead per turn: two markers, the role and two line feeds.
TEMPLATE_TOKENS = 5

_TURN_SORT_COLUMNS = ["turn", "role", "text", "tokens"]
_SPANS_TYPE = "array<struct<repeated: int, first: int, end: int>>"


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per three bytes. Suits Latin script; Chinese can need twice as many."""
    return ceil(octet_length(text) / 3)


def most_tokens(text: Column) -> Column:
    """Return the byte length, an upper bound on the token count of any byte-level tokenizer."""
    return octet_length(text)


def escape(text: Column) -> Column:
    """Escape any sequence that could start a template marker."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] | Column = estimate_tokens,
) -> DataFrame:
    """Split rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Each window holds as many new turns as fit in ``budget`` tokens. It starts by repeating the
    conversation's first system turn, if that came earlier, and up to ``history_turns`` preceding
    turns that fit in ``history_tokens`` and leave room for one new turn. A turn that still doesn't
    fit gets an over-budget window; nothing is truncated. ``count_tokens`` is either a column of
    exact token counts (null counts as 0) or a function of the escaped text.

    Output rows have ``conv_id``, ``window_id`` (in conversation order), ``text``, ``n_tokens``,
    ``n_turns``, ``n_repeated`` (leading turns repeated from earlier windows) and ``loss_spans``.
    Loss spans have a zero-based ``start`` and a ``length`` in code points. They cover only the text
    of new assistant turns, so each turn contributes to the loss once.

    A null text or role is treated as empty. ``turn`` is only a sort key, so it may have gaps, and
    nulls sort last. Rows with the same ``turn`` are all kept, with ties broken by role and text.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces no windows.
    """
    if budget < 1 or history_turns < 0:
        raise ValueError("the budget must be positive, and history can't be negative")
    text = coalesce("text", lit(""))
    tokens = (
        count_tokens if isinstance(count_tokens, Column) else count_tokens(escape(text))
    )
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        (greatest(tokens.cast("long"), lit(0)) + TEMPLATE_TOKENS).alias("tokens"),
    )
    turn_counts = normalized.groupBy("conv_id").count()
    long_convs = checkpoint_with_metrics(
        turn_counts.filter(col("count") > GATHERED_TURNS).select("conv_id")
    )
    spans = _compute_window_spans(budget, history_turns, history_tokens)
    windows = _build_short_conversation_windows(
        null_safe_anti_join(normalized, long_convs.side, ["conv_id"]), spans
    )
    if long_convs.rows:
        windows = windows.unionByName(
            _build_long_conversation_windows(
                null_safe_semi_join(normalized, long_convs), spans
            )
        )
    return _render_windows(windows)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of structs with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        body = substr(turn, length(header) + 2)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(body).alias("text"))

    rendered_turns = split(text, TURN_END.replace("|", r"\|"))
    return transform(F.slice(rendered_turns, 1, size(rendered_turns) - 1), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each of a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def _collect_ordered_turns() -> Column:
    """Collect a group's turns sorted by ``place``, with URL-encoded roles and escaped text."""
    role = url_encode("role").alias("role")
    text = escape(col("text")).alias("text")
    return sort_array(collect_list(struct("place", role, text, "tokens")))


def _windows(conversations: DataFrame, spans: Column) -> DataFrame:
    """Explode conversations into one row per window, with its turn indices in ``places``."""
    indices_sql = "array_compact(array(if(system < first, system, NULL))) || sequence(repeated, end - 1)"
    return (
        conversations.select("*", posexplode(spans).alias("window_id", "span"))
        .select("*", "span.*")
        .withColumn("places", expr(indices_sql))
        .withColumn("n_repeated", expr("size(places) - (end - first)"))
    )


def _build_short_conversation_windows(turns: DataFrame, spans: Column) -> DataFrame:
    window_spec = (
        Window.partitionBy("conv_id")
        .orderBy(_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = turns.withColumns(
        {
            "place": count("*").over(window_spec) - 1,
            "through": F.sum("tokens").over(window_spec),
        }
    )
    conversations = numbered.groupBy("conv_id").agg(
        *_conversation_summary_columns(), _collect_ordered_turns().alias("turns")
    )
    window_turns = expr("transform(places, it -> turns[it]) AS shown")
    return _windows(conversations, spans).select(
        "conv_id", "window_id", "n_repeated", window_turns
    )


def _build_long_conversation_windows(turns: DataFrame, spans: Column) -> DataFrame:
    aggregates = {"place": sum_before(lit(1)), "earlier": sum_before("tokens")}
    numbered = with_running_aggregates(
        turns, ["conv_id"], _TURN_SORT_COLUMNS, **aggregates
    )
    prefix_sums = numbered.withColumn("through", expr("earlier + tokens"))
    turn_indices = _windows(
        prefix_sums.groupBy("conv_id").agg(*_conversation_summary_columns()), spans
    ).selectExpr(
        "conv_id AS owner", "window_id", "n_repeated", "explode(places) AS wanted"
    )
    return (
        numbered.join(turn_indices, expr("place = wanted AND conv_id <=> owner"))
        .groupBy("conv_id", "window_id", "n_repeated")
        .agg(_collect_ordered_turns().alias("shown"))
    )


def _conversation_summary_columns() -> list[Column]:
    """Aggregate token prefix sums (``before``) and the index of the first ``system`` turn."""
    return [
        expr("array(0L) || sort_array(collect_list(through)) AS before"),
        expr(f"int(min(if(role = '{SYSTEM}', place, NULL))) AS system"),
    ]


def _compute_window_spans(
    budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Compute window boundaries from a conversation's summary columns.

    Each span holds the first ``repeated`` turn, the ``first`` new turn and the exclusive ``end``.
    """
    prefix_sums = col("before")
    system_idx = col("system")
    num_turns = size("before") - 1

    def sum_tokens(start: Column, end: Column) -> Column:
        return get(prefix_sums, end) - get(prefix_sums, start)

    def compute_span(first: Column) -> Column:
        has_system = coalesce(system_idx < first, lit(False))
        remaining_budget = budget - when(
            has_system, sum_tokens(system_idx, system_idx + 1)
        ).otherwise(0)
        history_budget = least(
            lit(history_tokens), remaining_budget - sum_tokens(first, first + 1)
        )
        earliest = greatest(
            first - history_turns, when(has_system, system_idx + 1).otherwise(0)
        )
        valid_starts = F.filter(
            sequence(earliest, first), lambda i: sum_tokens(i, first) <= history_budget
        )
        # Even an empty turn costs TEMPLATE_TOKENS, which bounds the number of turns per window.
        max_end = least(
            first.cast("long") + budget // TEMPLATE_TOKENS + 1, num_turns
        ).cast("int")

        def build_span(history_start: Column) -> Column:
            candidate_ends = sequence(first + 1, max_end)
            valid_ends = F.filter(
                candidate_ends,
                lambda i: sum_tokens(history_start, i) <= remaining_budget,
            )
            end = first + greatest(size(valid_ends), lit(1))
            return struct(
                history_start.alias("repeated"), first.alias("first"), end.alias("end")
            )

        return transform(F.array(coalesce(get(valid_starts, 0), first)), build_span)

    def last(array: Column) -> Column:
        return try_element_at(array, lit(-1))

    # Appending copies the array, so accumulate spans for one chunk of turns at a time.
    def append_chunk(chunks: Column, start: Column) -> Column:
        def append_span(spans: Column, turn_idx: Column) -> Column:
            prev_end = coalesce(last(spans)["end"], last(last(chunks))["end"], lit(0))
            return when(turn_idx < prev_end, spans).otherwise(
                concat(spans, compute_span(turn_idx))
            )

        turn_indices = sequence(start, least(start + GATHERED_TURNS, num_turns) - 1)
        chunk = aggregate(turn_indices, F.array().cast(_SPANS_TYPE), append_span)
        return concat(chunks, F.filter(F.array(chunk), lambda x: size(x) > 0))

    starts = sequence(lit(0), num_turns - 1, lit(GATHERED_TURNS))
    return flatten(
        aggregate(starts, F.array().cast(f"array<{_SPANS_TYPE}>"), append_chunk)
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END)
        )

    def build_loss_span(turn: Column, turn_idx: Column) -> Column:
        offset = aggregate(
            F.slice("lengths", 1, turn_idx), lit(0), lambda acc, x: acc + x
        )
        start = offset + len(TURN_START) + length(turn["role"]) + 1
        is_target = (turn["role"] == ASSISTANT) & (turn_idx >= col("n_repeated"))
        return when(
            is_target,
            struct(start.alias("start"), length(turn["text"]).alias("length")),
        )

    return (
        windows.withColumn("written", transform("shown", render_turn))
        .withColumn("lengths", transform("written", lambda x: length(x)))
        .select(
            "conv_id",
            "window_id",
            array_join("written", "").alias("text"),
            expr("aggregate(shown.tokens, 0L, (total, it) -> total + it)").alias(
                "n_tokens"
            ),
            size("shown").alias("n_turns"),
            "n_repeated",
            array_compact(transform("shown", build_loss_span)).alias("loss_spans"),
        )
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Reconstruct and hash each conversation from its windows, for validation against the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a line feed after each
    field. ``loss_sha256`` hashes the ``loss_chars`` characters in the loss spans. Hashing needs its
    input as a single value, so unlike formatting, this holds a whole conversation in memory.
    """
    text, turns = col("text"), col("turns")
    new_turns = F.slice(parse_turns(text), col("n_repeated") + 1, col("n_turns"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part = struct(
        "window_id",
        array_join(lines, "").alias("turns"),
        array_join(extract_loss_texts(text, col("loss_spans")), "").alias("loss"),
    )
    return (
        windows.withColumn("turns", new_turns)
        .select(
            "conv_id",
            part.alias("part"),
            size(turns).alias("turns"),
            length(text).alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            F.sum("turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
            "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
            "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )
