"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Null texts are treated as empty and pass the
filters, rows with a null id get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.jaccard import drop_near_duplicates
from matchlake.llm.packing import pack_pieces
from matchlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    get_default_tokenizer_path,
    read,
)
from matchlake.llm.rows import materialize_compact
from matchlake.llm.secrets import label_by_rules, learn_formats
from matchlake.llm.tokens import tokenize_into_pieces
from matchlake.llm.toxicity import fit_toxicity
from matchlake.operators.reuse import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled examples and drop documents with P(toxic) above 0.5."""
    labels = read(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    return fit_toxicity(read(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the first per cluster."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows whose text changed."""
    nested_docs = docs.select(F.struct("*").alias("row"), "text")
    masked = learn_formats(label_by_rules(docs)).redact(nested_docs)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(text != row.text, length(text), row.n_chars)")
        )
    return masked.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids``, sequence and offset."""
    pieces = tokenize_into_pieces(
        docs, get_default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_compact(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
