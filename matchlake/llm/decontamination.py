"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.postings import (
    PositionalIndex,
    build_index,
    find_phrases,
    extract_words,
)
from matchlake.llm.rows import doc_key, materialize_compact
from matchlake.operators.reuse import broadcast_if_small, release_materialized


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of ``window`` words for each ``item``, as ``terms``.

    A non-empty item shorter than ``window`` produces a single window.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        extract_words(F.col("text")).alias("all"),
    )
    start_expr = f"explode(sequence(1, greatest(size(all) - {window} + 1, 1))) AS start"
    exploded = items.filter("size(all) > 0").selectExpr("*", start_expr)
    return materialize_compact(
        exploded.selectExpr("item", f"slice(all, start, {window}) AS terms").distinct()
    )


def index_corpus(
    docs: DataFrame, benchmark: DataFrame | None = None
) -> PositionalIndex:
    """Build a positional index of the documents, limited to the terms in ``benchmark`` if given."""
    keyed_docs = docs.select(doc_key().alias("doc_id"), "text")
    if benchmark is None:
        return build_index(keyed_docs)
    return build_index(
        keyed_docs,
        benchmark.select(F.explode(extract_words(F.col("text"))).alias("term")),
    )


def compute_overlap_from_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Compute benchmark overlap from an ``index_corpus`` index, without rereading the documents.

    See ``compute_benchmark_overlap`` for the parameters and output columns.
    """
    windows = _build_item_windows(benchmark, window)
    phrases = materialize_compact(
        windows.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    matches = materialize_compact(find_phrases(index, phrases, slop))
    phrase_items = broadcast_if_small(
        windows.join(phrases, "terms").select("phrase", "item")
    )
    release_materialized(windows, phrases)

    hit_positions = matches.select("doc", F.explode("positions")).distinct()
    hit_counts = hit_positions.groupBy("doc").agg(F.count("*").alias("n_hit"))
    doc_items = (
        matches.join(phrase_items, "phrase")
        .groupBy("doc")
        .agg(F.collect_set("item").alias("items"))
    )
    joined = index.documents.join(hit_counts, "doc", "left").join(
        doc_items, "doc", "left"
    )
    return joined.fillna({"n_hit": 0}).selectExpr(
        "doc_id AS doc",
        "doc_id.id AS doc_id",
        "n_words",
        "n_hit",
        "ifnull(sort_array(items), array()) AS items",
        f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated",
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure the word n-gram overlap between each document's ``text`` and the benchmark's ``text``.

    Returns one row per input row with its ``doc`` key, ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by any matching n-gram of ``window`` words), ``items`` (the ``item_id`` of each matching
    benchmark item, sorted as strings) and ``contaminated`` (true if at least one word, and at least
    ``percent`` percent of all words, are covered). A ``slop`` above 0 also matches n-grams whose
    words have shifted by up to that many positions.

    Null texts have no words. Rows with null or duplicate ids are evaluated independently. Duplicate
    items count once, and items with a null id count towards ``n_hit`` but aren't listed in
    ``items``. Other columns are ignored. An empty corpus returns no rows, and an empty benchmark
    flags no documents.
    """
    index = index_corpus(docs, benchmark)
    overlap = compute_overlap_from_index(index, benchmark, window, percent, slop)
    release_materialized(index.postings)
    return overlap


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    flagged_keys = (
        compute_benchmark_overlap(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc")
    )
    keyed_docs = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(flagged_keys.distinct()), "doc", "left_anti"
    ).select("row.*")
