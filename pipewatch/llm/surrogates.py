"""PII pseudonymization with keyed surrogates that preserve type and format.

Each entity maps to the same surrogate across the corpus, regardless of formatting. Distinct
entities never share a surrogate, and no surrogate collides with an original value of the same
kind. Known given names are exempt from the latter, as they are permuted within script and gender.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, sort_array, struct

from pipewatch.functions.columns import alias_columns
from pipewatch.llm.entities import (
    STRUCTURED_PII_PREFILTER,
    generate_surrogate,
    structured_mentions,
    match_mention_format,
)
from pipewatch.llm.frames import (
    KEY_TYPE,
    left_join_by_doc,
    select_keyed_texts,
    map_texts,
    stored,
)
from pipewatch.llm.people import NAME_PREFILTER, name_mentions
from pipewatch.operators.joins import lookup, union_by_name

_ENTITY_KEY = ["kind", "value"]
_SPAN_ARROW_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_SPAN_DDL_FIELDS = "start: bigint, end: bigint, kind: string"


def pseudonymize_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and surrogate ``spans`` in that text.

    Replaces email, IP, device and street addresses; phone, card, bank account and national id
    numbers; and person names. Each span has ``start`` and ``end`` in code points (end exclusive)
    and a ``kind``.

    Keep ``key`` secret: anyone who has it can test guesses of the original values. The originals
    also remain in scratch storage until ``pipewatch.folders.clear_scratch`` is called.

    Null texts become empty strings, and texts without PII are unchanged. Every input row produces
    an output row, with identical results for duplicates. Empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a key")
    texts = select_keyed_texts(docs)
    schema = (
        f"doc {KEY_TYPE}, mentions array<struct<{_SPAN_DDL_FIELDS}, value: string>>"
    )
    mentions = map_texts(texts, _detect_mentions, schema).select(
        "doc", inline("mentions")
    )
    mentions = stored(mentions, "mentions")
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEY).distinct(), key)
    sorted_edits = sort_array(
        collect_set(struct(*_SPAN_ARROW_FIELDS, "surrogate"))
    ).alias("edits")
    edits = stored(
        lookup(mentions, surrogates, _ENTITY_KEY).groupBy("doc").agg(sorted_edits),
        "edits",
    )
    schema = f"doc_id bigint, text string, spans array<struct<{_SPAN_DDL_FIELDS}>>"
    return map_texts(left_join_by_doc(texts, edits), _replace_mentions, schema)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct (``kind``, ``value``).

    Each round generates one candidate per unassigned entity. A candidate is rejected if it is an
    original value or already assigned. Ties go to the smallest ``value``; rejected entities retry.
    """
    originals = entities.filter("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    pending, assigned = entities, []
    for attempt in count():
        reserved = union_by_name(originals, *assigned).select("kind", "surrogate")
        by_surrogate = union_by_name(
            _generate_candidates(pending, key, attempt), reserved
        ).groupBy("kind", "surrogate")
        resolved = by_surrogate.agg(
            *alias_columns(value="min(value)", free="count(*) = count(value)")
        )
        assigned.append(stored(resolved.filter("free").drop("free"), "surrogates"))
        pending = stored(
            lookup(pending, assigned[-1], _ENTITY_KEY, "left_anti"), "unassigned"
        )
        if pending.isEmpty():
            return union_by_name(*assigned)


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_surrogates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                generate_surrogate(key, attempt=attempt, **entity)
                for entity in batch.to_pylist()
            ]
            yield batch.append_column("surrogate", pa.array(candidates, pa.string()))

    schema = "kind string, value string, surrogate string"
    return entities.select(*_ENTITY_KEY).mapInArrow(add_surrogates, schema)


def _detect_mentions(batch: pa.RecordBatch) -> dict:
    mentions = [[] for _ in range(len(batch))]
    detectors = {
        STRUCTURED_PII_PREFILTER: structured_mentions,
        NAME_PREFILTER: name_mentions,
    }
    for prefilter, detector in detectors.items():
        for row in np.flatnonzero(pc.match_substring_regex(batch["text"], prefilter)):
            mentions[row] += detector(batch["text"][row].as_py())
    mention_type = pa.struct({**_SPAN_ARROW_FIELDS, "value": pa.string()})
    return {"doc": batch["doc"], "mentions": pa.array(mentions, pa.list_(mention_type))}


def _replace_mentions(batch: pa.RecordBatch) -> dict:
    has_edits = batch["edits"].is_valid()
    texts, spans = [], [[] for _ in range(len(batch))]
    for row in np.flatnonzero(has_edits):
        text, spans[row] = _apply_edits(
            batch["text"][row].as_py(), batch["edits"][row].as_py()
        )
        texts.append(text)
    return {
        "doc_id": batch["doc"].field("doc_id"),
        "text": pc.replace_with_mask(
            batch["text"], has_edits, pa.array(texts, batch["text"].type)
        ),
        "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_ARROW_FIELDS))),
    }


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    """Apply edits, replacing only the outer mention on overlap (e.g. a name within an email)."""
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for edit in sorted(edits, key=lambda edit: (edit["start"], -edit["end"])):
        start, end, kind, surrogate = edit.values()
        if start >= input_pos:
            prefix = text[input_pos:start]
            replacement = match_mention_format(text[start:end], kind, surrogate)
            parts += [prefix, replacement]
            input_pos = end
            output_pos = output_pos + len(prefix) + len(replacement)
            spans.append((output_pos - len(replacement), output_pos, kind))
    return "".join([*parts, text[input_pos:]]), spans
