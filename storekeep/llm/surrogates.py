"""Pseudonymization of PII and secrets using keyed surrogates of the same entity type.

Each surrogate comes from an RNG seeded with the key, the entity and an attempt number. Every task therefore generates
the same surrogate, and mentions of one entity stay consistent. Detection runs once over the texts. Spark then resolves,
across the whole corpus, which candidates are names, which gender each name has, and which attempt gives each entity a
value that collides with neither a real value nor another surrogate.

Only rows that may contain an entity are written to the shared folder and shuffled. They hold raw text, so secure that
folder like the corpus. The other intermediate tables contain offsets and keyed digests, never plaintext values.
"""

import hmac
from dataclasses import dataclass, field
from functools import partial, reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    conv,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from storekeep.llm.batches import (
    unique_column_name,
    text_bytes,
    valid_text,
    with_computed_columns,
)
from storekeep.llm.entities import (
    ENTITY_TYPES,
    Mention,
    may_contain_entities,
    find_mentions_batch,
    expand_mentions,
)
from storekeep.operators.skew import balanced_join
from storekeep.workspace import store_and_sum, write_through

MIN_NAME_SHARE = 0.01

_CANDIDATES_PER_STEP = 6
_MAX_STEPS = 24
_DETECTED_SCHEMA = """text string, surrogates array<struct<
    start: int, end: int, kind: string, entity: binary, style: string, full_name: binary, recognised: boolean>>"""
_REPLACED_SCHEMA = (
    "text string, surrogates array<struct<kind: string, start: int, end: int>>"
)


def replace_personal_data(
    documents: DataFrame, key: str, min_name_share: float = MIN_NAME_SHARE
) -> DataFrame:
    """Pseudonymize ``text`` and add ``surrogates``, the kind and character span of each replacement in the new text.

    Covers e-mail, IP and street addresses, phone, card, account and social security numbers, secrets and names.
    A full name is replaced everywhere if it is recognised in at least ``min_name_share`` of the texts containing it.
    Surrogates preserve format, valid check digits, script and gender. They are unique per entity and never match a
    value found in the corpus. If a format has too few available values, it is extended by a character or syllable.

    Null texts and texts without entities are unchanged. Identical texts produce identical output, regardless of id.
    Texts of any length are scanned in full, in linear time. Keep the key secret: anyone who has it can verify a guess
    at an original value.
    """
    if not key:
        raise ValueError("the key must not be empty")
    generator = _SurrogateGenerator(key.encode())
    text = valid_text()
    row_id_col = unique_column_name(documents, "row")
    plan_col = unique_column_name(documents, "planned")
    detected = with_computed_columns(
        documents, [text], _DETECTED_SCHEMA, generator.list_mentions
    ).filter(col("surrogates").isNotNull())
    candidate_docs = write_through(
        detected.withColumn(row_id_col, monotonically_increasing_id())
    )
    mentions = _filter_confirmed_mentions(
        candidate_docs.select(col(row_id_col).alias("row"), inline("surrogates")),
        min_name_share,
    )

    replacement = struct("start", "end", "kind", "entity", "style", "attempt")
    resolved = balanced_join(
        mentions.drop("kind", "style"),
        _resolve_surrogate_collisions(_aggregate_entities(mentions), generator),
        ["entity"],
    )
    plans = (
        resolved.groupBy("row").agg(collect_set(replacement)).toDF(row_id_col, plan_col)
    )
    docs_with_plans = candidate_docs.join(plans.hint("merge"), row_id_col, "left")
    rewritten_docs = with_computed_columns(
        docs_with_plans,
        [col("text"), col(plan_col)],
        _REPLACED_SCHEMA,
        generator.rewrite,
    ).drop(row_id_col, plan_col)
    clean_docs = with_computed_columns(
        documents, [text], _REPLACED_SCHEMA, _prefilter_texts
    ).filter(col("surrogates").isNotNull())
    return clean_docs.union(rewritten_docs)


def derive_corpus_key(documents: DataFrame) -> str:
    """Derive a key that can only be reproduced from all of the original texts. Changing any text changes the key."""
    digests = documents.select(sha2(text_bytes(), 256).alias("digest"))
    chunks = (
        conv(substring("digest", start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17, 33, 49)
    )
    return repr(tuple(map(str, digests.agg(*map(F.sum, chunks)).first())))


@dataclass(frozen=True)
class _SurrogateGenerator:
    """Operations that depend on the secret key: hashing, surrogate generation and text rewriting."""

    key: bytes = field(repr=False)

    def list_mentions(self, texts: pa.Array) -> tuple[pa.Array, list]:
        """Return the texts that may contain an entity and their hashed mentions. Both are null for other rows."""

        def hash_mention(mention: Mention) -> Mention:
            full_name = mention.full_name and self.digest(
                "full name", mention.full_name
            )
            return mention._replace(
                value=self.digest(mention.kind, mention.value), full_name=full_name
            )

        hashed_mentions = [
            mentions and list(map(hash_mention, mentions))
            for mentions in find_mentions_batch(texts)
        ]
        indices = [
            None if mentions is None else index
            for index, mentions in enumerate(hashed_mentions)
        ]
        return texts.take(pa.array(indices, pa.int32())), hashed_mentions

    def draw(
        self, entities: pa.Array, kinds: pa.Array, styles: pa.Array, attempts: range
    ) -> list[list]:
        """Return each entity's ``(attempt, surrogate digest)`` pairs for the given attempts."""
        rows = zip(
            kinds.to_pylist(), entities.to_pylist(), styles.to_pylist(), strict=True
        )
        return [
            [
                [(n, self.digest(row[0], self.surrogate(*row, n))) for n in attempts]
                for row in rows
            ]
        ]

    def rewrite(self, texts: pa.Array, plans: pa.Array) -> tuple[list, list]:
        rewritten, spans = [], []
        for text, plan in zip(texts.to_pylist(), plans.to_pylist(), strict=True):
            new_text, new_spans = self._rewrite_one(text, plan) if plan else (text, [])
            rewritten.append(new_text)
            spans.append(new_spans)
        return rewritten, spans

    def surrogate(self, kind: str, entity: bytes, style: str, attempt: int) -> str:
        rng = Random(self.digest("draw", entity.hex(), str(attempt)))
        return ENTITY_TYPES[kind].make(
            style, rng, max(0, attempt - 1) // _CANDIDATES_PER_STEP
        )

    def digest(self, *parts: str) -> bytes:
        return hmac.digest(self.key, "\0".join(parts).encode(), "sha256")[:16]

    def _rewrite_one(self, text: str, plan: list[dict]) -> tuple[str, list]:
        mentions = [
            Mention(
                start, end, kind, self.surrogate(kind, entity, style, attempt), style
            )
            for start, end, kind, entity, style, attempt in map(dict.values, plan)
        ]
        parts = []
        spans = []
        read_offset = 0
        write_offset = 0
        for mention in expand_mentions(text, mentions):
            surrogate = ENTITY_TYPES[mention.kind].write(
                mention.value, text[mention.start : mention.end]
            )
            parts += [text[read_offset : mention.start], surrogate]
            start = write_offset + mention.start - read_offset
            read_offset = mention.end
            write_offset = start + len(surrogate)
            spans.append((mention.kind, start, write_offset))
        return "".join([*parts, text[read_offset:]]), spans


def _prefilter_texts(texts: pa.Array) -> tuple[pa.Array, list]:
    """Return the texts unchanged, with an empty surrogate list where entities are ruled out and null elsewhere."""
    return texts, [
        None if is_candidate else []
        for is_candidate in may_contain_entities(texts).to_pylist()
    ]


def _filter_confirmed_mentions(mentions: DataFrame, min_share: float) -> DataFrame:
    """Keep recognised mentions, plus candidates whose full name is recognised in at least ``min_share`` of its rows."""
    names = (
        mentions.dropna(subset="full_name")
        .groupBy("full_name", "row")
        .agg(F.max("recognised").alias("shown"))
    )
    shares = names.groupBy("full_name").agg(
        avg(col("shown").cast("int")).alias("share")
    )
    confirmed_names = shares.filter((col("share") > 0) & (col("share") >= min_share))
    confirmed = balanced_join(
        mentions.filter("NOT recognised"), confirmed_names, ["full_name"], "left_semi"
    )
    return (
        mentions.filter("recognised")
        .unionByName(write_through(confirmed))
        .drop("full_name", "recognised")
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return each ``entity`` with its ``kind`` and most frequent ``style``, preferring styles with a known gender."""
    priority = struct(~col("style").endswith(" unknown"), "count", "style")
    style_counts = mentions.groupBy("entity", "kind", "style").count()
    return style_counts.groupBy("entity", "kind").agg(
        max_by("style", priority).alias("style")
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, generator: _SurrogateGenerator
) -> DataFrame:
    """Add the ``attempt`` number that gives each entity a unique surrogate.

    In each step, every pending entity proposes its first unused candidate, and the smallest entity wins any conflict.
    The first step tries one candidate, which resolves nearly all entities. Each step after the second uses a larger
    format.
    """
    pending = write_through(entities)
    used_values = pending.select(col("entity").alias("value"))
    resolved = []
    for step in range(_MAX_STEPS):
        attempts = range(
            max(0, (step - 1) * _CANDIDATES_PER_STEP + 1),
            step * _CANDIDATES_PER_STEP + 1,
        )
        input_cols = list(map(col, entities.columns))
        draw_fn = partial(generator.draw, attempts=attempts)
        assigned = write_through(
            with_computed_columns(
                pending,
                input_cols,
                "draws array<struct<attempt: int, value: binary>>",
                draw_fn,
            )
            .select(*input_cols, inline("draws"))
            .join(used_values, "value", "left_anti")
            .groupBy(*input_cols)
            .agg(F.min(struct("attempt", "value")).alias("bid"))
            .groupBy("bid.value")
            .agg(F.min(struct(*input_cols, "bid.attempt")).alias("winner"))
            .select("value", "winner.*")
        )
        resolved.append(assigned.drop("value"))
        used_values = used_values.unionByName(assigned.select("value"))
        pending, pending_count = store_and_sum(
            pending.join(assigned, "entity", "left_anti"), lit(1), write_through
        )
        if not pending_count:
            return reduce(DataFrame.unionByName, resolved)
    raise RuntimeError(
        "the corpus leaves too few free values to give every entity a surrogate of its own"
    )
