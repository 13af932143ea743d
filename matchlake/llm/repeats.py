"""Exact substring deduplication (Lee et al., 2022) using prefix-free parsing.

1. Parse each text into phrases and count triggers across the corpus. A window whose trigger occurs
   once is unique, so only the repetitive part of the corpus needs further processing.
2. Deduplicate identical phrases with identical continuations before the shuffle, keeping one
   dictionary entry with the earliest occurrence. A million copies of a passage cost the same as one.
3. Partition entries by their closing trigger, then combine the dictionary and parse suffix orders
   within each task to find the first occurrence of each window.
4. Remove every other window that starts in such a phrase, since it is a duplicate.

Windows are compared by bytes rather than by hash, so the result is exact at any scale.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import Batches
from matchlake.llm.batches import (
    from_list_array,
    map_text_batches,
    map_texts,
    concat_ranges,
    to_list_array,
    find_true_runs,
)
from matchlake.llm.phrases import PhraseParser
from matchlake.llm.rows import DOC_KEY_TYPE, select_keyed_texts, materialize_compact
from matchlake.operators.reuse import release_materialized

# Skew threshold: more frequent triggers are shuffled by window instead of sorted in a single task.
HOT_TRIGGER = 20_000

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _find_shared_phrases(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return, per ``doc``, the indices of ``phrases`` with a repeated trigger and the ``hot`` subset."""

    def fingerprint_triggers(batch: pa.Array) -> pa.Array:
        raw_texts = batch.cast(pa.binary()).to_pylist()
        return to_list_array(
            [parser.fingerprints(text, parser.cuts(text)[1:]) for text in raw_texts]
        )

    triggers_df = texts.select(
        "doc", map_texts(fingerprint_triggers, "array<bigint>").alias("triggers")
    )
    parsed_df = materialize_compact(
        triggers_df.withColumn("row", F.monotonically_increasing_id())
    )
    phrases_df = parsed_df.select(
        "row", F.posexplode("triggers").alias("phrase", "trigger")
    )
    # Materializing forces a shuffle on this side too, so Spark can split a skewed trigger's join.
    repeated_triggers_df = materialize_compact(
        phrases_df.groupBy("trigger").count().filter("count > 1")
    )
    grouped_by_row = phrases_df.join(repeated_triggers_df, "trigger").groupBy("row")
    phrase_lists_df = grouped_by_row.agg(
        F.collect_list("phrase").alias("phrases"),
        F.collect_list(F.when(F.col("count") > HOT_TRIGGER, F.col("phrase"))).alias(
            "hot"
        ),
    )
    shared_phrases_df = materialize_compact(
        parsed_df.groupBy("doc")
        .agg(F.min("row").alias("row"))
        .join(phrase_lists_df, "row")
        .drop("row")
    )
    release_materialized(parsed_df, repeated_triggers_df)
    return shared_phrases_df


def _extract_contexts(
    parser: PhraseParser, text: bytes, phrases: np.ndarray, hot: np.ndarray
) -> dict:
    """Return the context columns for a text's shared phrases in which a full window starts."""
    boundaries = parser.cuts(text)
    phrases = phrases[boundaries[phrases] + parser.window <= len(text)]
    starts = boundaries[phrases]
    trigger_offsets = boundaries[phrases + 1]
    context_spans = zip(starts.tolist(), (trigger_offsets + parser.window - 1).tolist())
    return {
        "start": starts,
        "trigger": parser.fingerprints(text, trigger_offsets),
        "lead": trigger_offsets - starts,
        "hot": np.isin(phrases, hot),
        "context": np.array([text[start:end] for start, end in context_spans], object),
    }


def _build_context_dictionary(
    texts: DataFrame, shared_phrases_df: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return each distinct shared-phrase ``context`` with its ``first`` document and offset."""

    def extract_batch_contexts(batches: Batches) -> Batches:
        for batch in batches:
            phrase_lists = from_list_array(batch["phrases"]), from_list_array(
                batch["hot"]
            )
            contexts = [
                _extract_contexts(parser, *args)
                for args in zip(batch["text"].to_pylist(), *phrase_lists)
            ]
            row_indices = np.repeat(
                np.arange(len(contexts)), [len(ctx["start"]) for ctx in contexts]
            )
            columns = {
                name: np.concatenate([ctx[name] for ctx in contexts])
                for name in contexts[0]
            }
            if len(row_indices):
                yield pa.record_batch(
                    {"doc": batch["doc"].take(row_indices), **columns}
                )

    schema = f"doc {DOC_KEY_TYPE}, start long, trigger long, lead long, hot boolean, context binary"
    occurrences_df = materialize_compact(
        map_text_batches(
            texts.join(shared_phrases_df, "doc"), extract_batch_contexts, schema
        )
    )
    first_occurrence = F.min(F.struct("doc", "start")).alias("first")
    dictionary_df = materialize_compact(
        occurrences_df.groupBy("trigger", "lead", "hot", "context").agg(
            first_occurrence
        )
    )
    release_materialized(occurrences_df)
    return dictionary_df


def _rebatch_by_trigger(batches: Batches) -> Batches:
    """Rebatch trigger-sorted input so that no trigger spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        triggers = combined["trigger"].to_numpy()
        last_group_start = np.searchsorted(triggers, triggers[-1])
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def _find_first_occurrences(
    dictionary_df: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return, per ``doc``, the offset ranges in shared phrases where a window first occurs."""

    def find_first_windows(batches: Batches) -> Batches:
        for batch in _rebatch_by_trigger(batches):
            row_indices, starts, ends = parser.first_windows(
                batch["context"], batch["lead"].to_numpy()
            )
            base_offsets = batch["start"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "start": base_offsets + starts,
                    "end": base_offsets + ends,
                }
            )

    entries_df = dictionary_df.select("trigger", "lead", "hot", "context", "first.*")
    partitioned_df = entries_df.filter("NOT hot").repartition("trigger")
    sorted_df = partitioned_df.sortWithinPartitions("trigger", "doc", "start")
    cold_ranges_df = sorted_df.mapInArrow(
        find_first_windows, f"doc {DOC_KEY_TYPE}, start bigint, end bigint"
    )
    window_offsets_sql = f"explode(sequence(0, least(lead - 1, length(context) - {parser.window}))) AS step"
    hot_ranges_df = (
        entries_df.filter("hot")
        .selectExpr("*", window_offsets_sql)
        .groupBy(F.expr(f"substring(context, step + 1, {parser.window})"))
        .agg(F.expr("min(struct(doc, start + step AS start)) AS first"))
        .selectExpr("first.*", "first.start + 1 AS end")
    )
    # A document's ranges are disjoint, so sorting starts and ends separately keeps them paired.
    sorted_bounds = [
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    ]
    return materialize_compact(
        cold_ranges_df.union(hot_ranges_df).groupBy("doc").agg(*sorted_bounds)
    )


def _remove_repeated_spans(
    parser: PhraseParser,
    text: bytes,
    phrases: np.ndarray,
    first_starts: np.ndarray,
    first_ends: np.ndarray,
) -> tuple[list[tuple[int, int]], bytes]:
    """Return removed spans and remaining bytes, given shared phrases and first-occurrence ranges."""
    if not len(phrases):
        return [], text
    boundaries = parser.cuts(text)
    is_repeat_start = np.zeros(len(text), bool)
    is_repeat_start[
        concat_ranges(
            boundaries[phrases], boundaries[phrases + 1] - boundaries[phrases]
        )
    ] = True
    is_repeat_start[concat_ranges(first_starts, first_ends - first_starts)] = False
    is_removed = np.zeros(len(text), bool)
    for start, end in zip(
        *find_true_runs(is_repeat_start[: len(text) - parser.window + 1])
    ):
        is_removed[start : end + parser.window - 1] = True
    return (
        list(zip(*find_true_runs(is_removed))),
        np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
    )


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs earlier.

    An earlier occurrence starts in a smaller ``doc_id`` or at a lower offset in the same ``text``.
    Substrings never cross documents and are matched against the original input. Each output row has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive) and the
    ``kept`` bytes. ``kept`` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and all get its result; different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input produces empty output.
    """
    if window < 16:
        raise ValueError("A window must have at least 16 bytes")
    parser = PhraseParser(window)
    texts = select_keyed_texts(docs)
    shared_phrases_df = _find_shared_phrases(texts, parser)
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    dictionary_df = _build_context_dictionary(texts, shared_phrases_df, parser)
    first_occurrences_df = _find_first_occurrences(dictionary_df, parser)
    release_materialized(dictionary_df)

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            raw_texts = batch["text"].to_pylist()
            list_columns = (
                from_list_array(batch[name]) for name in ("phrases", "starts", "ends")
            )
            spans, deduplicated_texts = zip(
                *(
                    _remove_repeated_spans(parser, *args)
                    for args in zip(raw_texts, *list_columns)
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc"].field("id"),
                    "n_bytes": pa.array(map(len, raw_texts), pa.int64()),
                    "spans": pa.array(spans, _SPANS_TYPE),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    annotated_df = texts.join(shared_phrases_df, "doc", "left").join(
        first_occurrences_df, "doc", "left"
    )
    return map_text_batches(annotated_df, deduplicate_batches, schema)
