"""Repair conversation structure with minimum-cost edits, using survivor-coalescence Viterbi decoding.

Spark sorts the messages, and tasks stream them through the decoder. A conversation too large for one task is split
into parts, with the same result as decoding it in one pass:

1. Number the messages and detect duplicates with an aggregation.
2. Compute each part's transition cost for every pair of entry and exit states.
3. Run the same decoder over those summaries, one row per part, to resolve the boundary states.
4. Decode each part between its entry and exit states.
"""

from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    transform,
    when,
)

from storekeep.llm.batches import MEGABYTE, ddl_to_arrow_schema, text_or_empty
from storekeep.llm.survivors import Transition, SurvivorPaths
from storekeep.llm.turn_grammar import (
    AFTER_SYSTEM,
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    VALID_ROLE_TRANSITIONS,
    START,
    TRUNCATED,
    EditCosts,
    Grammar,
    next_role_and_state,
)
from storekeep.operators.ordering import with_row_number
from storekeep.operators.skew import balanced_join
from storekeep.workspace import store_and_sum, write_through

PART_BYTES = 8 * MEGABYTE

_ROW_BYTES = 256
_ROWS_PER_BATCH = 1024
_MAX_INT64 = 2**63 - 1
_WHITE, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEYS = ["key", "part"]
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
_TRANSITIONS_SCHEMA = """
    key string, part bigint, last_turn bigint, last_initial string,
    ways array<struct<entry: int, exit: int, cost: bigint>>"""
_BOUNDARIES_SCHEMA = "key string, part bigint, entry int, exit int, turn_before bigint, initial_before string"
_REPAIRED_SCHEMA = f"""
    conv_id bigint, part bigint, is_last boolean, {_COUNTS_SCHEMA}, audit string,
    messages array<struct<turn: bigint, role: string, text: string>>"""
_REPORT_SCHEMA = (
    f"conv_id bigint, {_COUNTS_SCHEMA}, audit string, repaired_sha256 string"
)


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each conversation's repaired ``messages``, the ``audit`` of edits, their ``cost`` and the fault counts.

    ``df`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Messages are sorted by turn (nulls first), role and
    text. Only a message's first matching fault is counted: ``blank``, ``duplicate`` (same role and text as an earlier
    message) or ``truncated`` (does not end in one of ``.!?``). Blanks and duplicates are always deleted. ``gaps``
    counts missing turn numbers, capped at the int64 maximum, and ``illegal`` counts invalid role transitions between
    adjacent messages. Cost ties are broken by the smallest audit in ASCII order. Inserted messages have a null turn
    and empty text.

    The output has one row per zero-based ``part`` of about ``part_bytes``, so most conversations produce one row. Null
    text is treated as blank, a null role becomes the empty string and is never valid, and rows with a null id form
    a single conversation. Other columns are ignored.
    """
    grammar = Grammar(costs)
    conv_id = col("conv_id").cast("bigint")
    messages = df.select(
        conv_id,
        concat_ws("", conv_id).alias("key"),
        col("turn").cast("bigint"),
        coalesce(make_valid_utf8(col("role").cast("string")), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    num_parts = ceil(F.sum(octet_length("text") + _ROW_BYTES) / part_bytes)
    sizes = messages.groupBy("key").agg(
        count("*").alias("rows"), ceil(count("*") / num_parts).alias("part_rows")
    )
    oversized_df, num_oversized = store_and_sum(
        sizes.filter("rows > part_rows").drop("rows"), lit(1), write_through
    )

    assigned_df = messages.withColumns(
        {"part": lit(0).cast("bigint"), "entry": lit(START), "exit": lit(END)}
    )
    if num_oversized:
        split_df = _split_into_parts(
            balanced_join(messages, oversized_df, ["key"]), grammar
        )
        assigned_df = balanced_join(
            assigned_df, oversized_df, ["key"], "left_anti"
        ).unionByName(split_df, allowMissingColumns=True)
    return _stream_groups(
        assigned_df,
        _PART_KEYS,
        _SORT_COLUMNS,
        partial(_repair_part, grammar=grammar),
        _REPAIRED_SCHEMA,
    )


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize :func:`repair_conversations` output per conversation, with a digest of its ``role:text`` lines.

    Every ``conv_id`` in ``expected_df`` is reported; those without messages get zero counts and the digest of empty
    input. Text is shuffled only for multi-part conversations, whose parts must be hashed sequentially.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    text = array_join(lines, "\n")
    is_single_part = (col("part") == 0) & col("is_last")
    parts = repaired_df.select(
        *("conv_id", "part", *_COUNT_COLUMNS, "audit"),
        when(is_single_part, sha2(text, 256)).alias("digest"),
        when(~is_single_part, text).alias("text"),
    )
    if expected_df is not None:
        expected_ids = expected_df.select(col("conv_id").cast("bigint")).distinct()
        parts = parts.unionByName(expected_ids, allowMissingColumns=True)
    return _stream_groups(
        parts, ["conv_id"], ["part"], _aggregate_parts, _REPORT_SCHEMA
    )


def _split_into_parts(messages: DataFrame, grammar: Grammar) -> DataFrame:
    """Assign each message a ``part``, flag cross-part duplicates as ``repeated``, and join the boundary states."""
    numbered_df = with_row_number(
        messages, ["key"], _SORT_COLUMNS, "place"
    ).withColumns(
        {"part": expr("(place - 1) div part_rows"), "digest": sha2("text", 256)}
    )
    dedup_keys = ["key", "role", "digest"]
    first_parts = numbered_df.groupBy(*dedup_keys).agg(
        F.min("part").alias("first_part")
    )
    flagged_df = write_through(
        balanced_join(numbered_df, first_parts, dedup_keys).select(
            "conv_id",
            *_PART_KEYS,
            *_SORT_COLUMNS,
            (col("part") > col("first_part")).alias("repeated"),
        )
    )
    transitions = _stream_groups(
        flagged_df,
        _PART_KEYS,
        _SORT_COLUMNS,
        partial(_compute_part_transitions, grammar=grammar),
        _TRANSITIONS_SCHEMA,
    )
    boundaries = _stream_groups(
        transitions,
        ["key"],
        ["part"],
        partial(_resolve_boundary_states, grammar=grammar),
        _BOUNDARIES_SCHEMA,
    )
    return flagged_df.join(boundaries, _PART_KEYS)


def _stream_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    process_group: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``process_group`` to an iterator of each group's sorted rows, without loading the group into memory."""
    arrow_schema, get_key = ddl_to_arrow_schema(schema), itemgetter(*group_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, bytes_read = [], 0

        def iter_rows() -> Iterator[dict]:
            nonlocal bytes_read
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    bytes_read += (chunk := batch.slice(start, _ROWS_PER_BATCH)).nbytes
                    yield from chunk.to_pylist()

        for result in chain.from_iterable(
            process_group(group) for _, group in groupby(iter_rows(), get_key)
        ):
            results.append(result)
            if bytes_read > MEGABYTE:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, bytes_read = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def _detect_faults(messages: Iterable[dict]) -> Iterator[tuple[dict, str | None]]:
    seen = set()
    for message in messages:
        dedup_key = (message["role"], message["text"])
        last_char = message["text"].rstrip(_WHITE)[-1:]
        if not last_char:
            yield message, BLANK
        elif dedup_key in seen or message.get("repeated"):
            yield message, DUPLICATE
        else:
            seen.add(dedup_key)
            yield message, None if last_char in _SENTENCE_ENDS else TRUNCATED


def _compute_part_transitions(
    messages: Iterator[dict], grammar: Grammar
) -> Iterator[dict]:
    decoders = {
        entry: SurvivorPaths(entry, grammar.costs.margin) for entry in range(END)
    }
    for message, fault in _detect_faults(messages):
        for decoder in decoders.values():
            decoder.advance(grammar.moves(message["role"][:1], fault))
    transitions = [
        (entry, *exit_cost)
        for entry, decoder in decoders.items()
        for exit_cost in decoder.costs().items()
    ]
    yield {
        **message,
        "last_turn": message["turn"],
        "last_initial": message["role"][:1],
        "ways": transitions,
    }


def _resolve_boundary_states(
    crossings: Iterator[dict], grammar: Grammar
) -> Iterator[dict]:
    decoder = SurvivorPaths(START, grammar.costs.margin)
    prev_context = {}
    pending = []
    for part in crossings:
        transitions = {}
        for path in part["ways"]:
            transitions.setdefault(path["entry"], []).append(
                Transition(path["exit"], path["cost"], part | prev_context | path)
            )
        pending += decoder.advance(transitions)
        yield from pending[:-1]
        pending = pending[-1:]
        prev_context = {
            "turn_before": part["last_turn"],
            "initial_before": part["last_initial"],
        }
    *preceding, last, _ = pending + decoder.advance(grammar.closing)
    yield from [*preceding, last | {"exit": END}]


def _repair_part(messages: Iterator[dict], grammar: Grammar) -> Iterator[dict]:
    first_row = next(messages)
    state, prev_turn, role_initial = (
        first_row["entry"],
        first_row.get("turn_before"),
        first_row.get("initial_before"),
    )
    decoder, pending = SurvivorPaths(state, grammar.costs.margin), deque()
    counts, audit, repaired = Counter(), [], []

    def apply_edits(edits: list[str]) -> None:
        nonlocal state
        for edit in "".join(edits):
            audit.append(edit)
            edited = {"turn": None, "text": ""} if edit == "I" else pending.popleft()
            if edit != "D":
                role, state = next_role_and_state(state)
                role = edited["role"] if edit == "K" else role
                state = AFTER_SYSTEM if role[0] == "s" else state
                repaired.append((edited["turn"], role, edited["text"]))

    for message, fault in _detect_faults(chain([first_row], messages)):
        counts[fault] += 1
        counts["gaps"] += (
            0 if prev_turn is None else max(0, message["turn"] - prev_turn - 1)
        )
        counts["illegal"] += (
            role_initial is not None
            and role_initial + message["role"][:1] not in VALID_ROLE_TRANSITIONS
        )
        prev_turn, role_initial = message["turn"], message["role"][:1]
        pending.append(message)
        apply_edits(decoder.advance(grammar.moves(role_initial, fault)))
    is_last = first_row["exit"] == END
    apply_edits(
        decoder.advance(grammar.closing)
        if is_last
        else decoder.finish(first_row["exit"])
    )
    counts["cost"] = decoder.costs()[first_row["exit"]]
    yield {
        **first_row,
        **_clamp_to_int64(counts),
        "is_last": is_last,
        "audit": "".join(audit),
        "messages": repaired,
    }


def _aggregate_parts(parts: Iterator[dict]) -> Iterator[dict]:
    counts = Counter()
    audit = []
    hasher = sha256()
    separator = b""
    for part in parts:
        counts.update({name: part[name] or 0 for name in _COUNT_COLUMNS})
        audit.append(part["audit"] or "")
        if part["text"]:
            hasher.update(separator + part["text"].encode())
            separator = b"\n"
    digest = part["digest"] or hasher.hexdigest()
    yield {
        "conv_id": part["conv_id"],
        **_clamp_to_int64(counts),
        "audit": "".join(audit),
        "repaired_sha256": digest,
    }


def _clamp_to_int64(counts: Counter) -> dict[str, int]:
    return {name: min(counts[name], _MAX_INT64) for name in _COUNT_COLUMNS}
