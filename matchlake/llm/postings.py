"""A materialized positional inverted index, with phrase and proximity search implemented as joins.

Uses only built-in DataFrame operations; no Python runs on the executors.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.rows import ascii_lower, materialize_compact
from matchlake.operators.reuse import broadcast_if_small

# Runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Words are never empty, so the empty string can be the end-of-document sentinel in the postings.
_END_MARKER = ""


class PositionalIndex(NamedTuple):
    """``postings`` of ``term``, ``doc`` and ``position``, and each ``doc``'s id and ``n_words``."""

    postings: DataFrame
    documents: DataFrame

    def write(self, path: str) -> None:
        """Write the index to a new directory, so that later searches don't need to read the texts."""
        self.postings.sortWithinPartitions("term").write.parquet(f"{path}/postings")
        self.documents.write.parquet(f"{path}/documents")


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Read an index written by ``PositionalIndex.write``."""
    tables = (spark.read.parquet(f"{path}/{name}") for name in PositionalIndex._fields)
    return PositionalIndex(*tables)


def extract_words(text: Column) -> Column:
    """Tokenize text into words, lowercasing A-Z. Null text gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def build_index(
    docs: DataFrame, vocabulary: DataFrame | None = None
) -> PositionalIndex:
    """Index each row's ``text``, optionally restricted to the ``term`` column of ``vocabulary``.

    Each input partition becomes one segment sorted by term, so even the most frequent term is
    spread across all tasks. ``doc`` is a surrogate key for each row, independent of ``doc_id``.
    """
    keyed_docs = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("doc")
    )
    terms = F.posexplode(
        F.concat(extract_words(F.col("text")), F.array(F.lit(_END_MARKER)))
    )
    tokens = keyed_docs.select("doc_id", "doc", terms.alias("position", "term"))
    if vocabulary is not None:
        end_marker = docs.sparkSession.range(1, numPartitions=1).select(
            F.lit(_END_MARKER)
        )
        allowed_terms = broadcast_if_small(
            vocabulary.select("term").union(end_marker).distinct()
        )
        tokens = tokens.join(allowed_terms, "term", "left_semi")
    is_end_marker = F.col("term") == _END_MARKER
    unsorted_postings = tokens.withColumn(
        "doc_id", F.when(is_end_marker, F.col("doc_id"))
    )
    postings = materialize_compact(unsorted_postings.sortWithinPartitions("term"))
    documents = postings.filter(is_end_marker).selectExpr(
        "doc", "doc_id", "bigint(position) AS n_words"
    )
    return PositionalIndex(postings, materialize_compact(documents))


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rarity`` rank, where 1 is the rarest.

    Phrases containing a term that is missing from the index can't match and are dropped.
    """
    terms = phrases.selectExpr(
        "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    rarity_window = Window.partitionBy("phrase").orderBy("count", "offset")
    frequencies = broadcast_if_small(postings.groupBy("term").count())
    ranked = terms.join(frequencies, "term", "left").withColumns(
        {
            "rarity": F.row_number().over(rarity_window),
            "fewest": F.first("count").over(rarity_window),
        }
    )
    return materialize_compact(
        ranked.filter("fewest IS NOT NULL").drop("count", "fewest")
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find every occurrence of each phrase, given as a unique ``phrase`` id and a ``terms`` array.

    Returns ``phrase``, ``doc``, ``start`` and the matched ``positions``. A ``slop`` above 0 makes
    this a proximity search: each term may be up to that many words from its expected position
    relative to the phrase's rarest term, in any order.

    The posting lists of the two rarest terms are shifted by their offsets and intersected. The long
    posting lists of frequent terms are read only for the resulting documents and positions.
    """
    terms = _rank_terms_by_rarity(index.postings, phrases)
    shifts_expr = f"sequence({-slop}, {slop})"
    candidates = materialize_compact(
        index.postings.join(broadcast_if_small(terms.filter("rarity <= 2")), "term")
        .selectExpr("*", f"explode(if(rarity = 1, array(0), {shifts_expr})) AS shift")
        .groupBy("phrase", "doc", F.expr("position - offset + shift AS start"))
        .agg(F.expr("bit_or(if(length = 1, 3, rarity)) AS lists"))
        .filter("lists = 3")
        .drop("lists")
    )
    candidate_postings = index.postings.join(
        broadcast_if_small(candidates.select("doc").distinct()), "doc", "left_semi"
    )
    expected_postings = (
        candidates.join(broadcast_if_small(terms), "phrase")
        .selectExpr("*", f"explode({shifts_expr}) AS shift")
        .withColumn("position", F.expr("start + offset + shift"))
    )
    return (
        expected_postings.join(
            candidate_postings, ["doc", "position", "term"], "left_semi"
        )
        .groupBy("phrase", "doc", "start", "length")
        .agg(
            F.collect_set("offset").alias("offsets"),
            F.collect_set("position").alias("positions"),
        )
        .filter("size(offsets) = length")
        .selectExpr("phrase", "doc", "start", "sort_array(positions) AS positions")
    )
