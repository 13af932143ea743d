"""Corpus jobs, each of which runs one operator with standard settings on a directory of tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import secrets, urls
from matchlake.llm.decontamination import compute_benchmark_overlap
from matchlake.llm.jaccard import cluster_by_jaccard
from matchlake.llm.neighbours import quantize, find_top_inner_products
from matchlake.llm.packing import pack_pieces
from matchlake.llm.quality import fit_quality
from matchlake.llm.repeats import remove_repeats
from matchlake.llm.sharding import assign_shards, shard_for_key
from matchlake.llm.tokens import tokenize_into_pieces
from matchlake.llm.toxicity import fit_toxicity
from matchlake.sources.tables import table_path

NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}

# DuckDB reference queries for the rule-based parts of the URL and secret results.
URL_RULE_MATCHES_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, URL_RULES.items()))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT * FROM parts LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
        AND starts_with(path, rule[strpos(rule, '/'):])
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

SECRET_COUNTS_SQL = """
SELECT doc_id,
    len(list_filter(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
        lambda value: length(value) >= 6)) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, using the rules and formats inferred from their matches.

    Spans cover the full match, so an assignment's span runs from its name to the end of its value.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = secrets.learn_formats(secrets.label_by_rules(docs)).scan(docs)
    full_spans_sql = "transform(secrets, (s, place) -> struct(s.match_start AS start, place, s.kind, s.end))"
    format_spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    rule_matches_sql = f"filter(secrets, s -> s.kind != '{secrets.FORMAT_KIND}')"
    return scanned_df.withColumn(
        "secrets", F.sort_array(F.expr(full_spans_sql))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in secrets.SECRET_RULES
        ),
        f"sha2({format_spans_sql(rule_matches_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeats(read(spark, data_dir, "documents"), window=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the compression classifier, holding out a third of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(3, 1)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(fit_quality(docs, labels).score(docs), held_out)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    clusters_df = cluster_by_jaccard(
        read(spark, data_dir, "documents"), width=4, percent=85
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    docs = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 8L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, with vectors quantized to 1/64."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return find_top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules or trees trained on rule-labelled pages."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, URL_RULES, urls.labelled_by_rules(pages, URL_RULES)
    ).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return their positions."""
    docs = read(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity by nearest neighbours, holding out a fifth of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(5, 0)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(
        fit_toxicity(docs, labels).score(docs), held_out, "neighbours", "markers"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return compute_benchmark_overlap(docs, benchmark, window=13, percent=5).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )
