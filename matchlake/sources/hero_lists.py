"""Parsing of hero lists. Each fetch returns all heroes as one JSON array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.strict_json import (
    split_json_array,
    parse_json_strict,
    unescape_numbers,
    escape_numbers,
)
from matchlake.sources.documents import ARRIVAL_ORDER


def explode_hero_documents(payloads: DataFrame, latest: bool = False) -> DataFrame:
    """Explode the first (or latest) well-formed, non-empty list into one document per element."""
    elements_expr = split_json_array(escape_numbers("raw_json"))
    document_expr = unescape_numbers("element")
    return (
        payloads.filter(f"size({parse_json_strict('raw_json', 'array<string>')}) > 0")
        .orderBy(ARRIVAL_ORDER, ascending=not latest)
        .limit(1)
        .selectExpr(*ARRIVAL_ORDER, f"posexplode({elements_expr}) AS (offset, element)")
        .selectExpr(
            "offset + 1 AS list_position",
            *ARRIVAL_ORDER,
            f"{document_expr} AS raw_json",
        )
    )


def parse_hero_fields(documents: DataFrame) -> DataFrame:
    """Extract each hero's fields as raw strings; they are null for non-object elements."""
    schema = "struct<id: string, localized_name: string, primary_attr: string>"
    hero_expr = parse_json_strict(escape_numbers("raw_json"), schema)
    return documents.withColumn("hero", F.expr(hero_expr)).selectExpr(
        "fetch_id",
        "list_position",
        f"{unescape_numbers('hero.id')} AS id_text",
        f"{unescape_numbers('hero.localized_name')} AS localized_name",
        f"{unescape_numbers('hero.primary_attr')} AS primary_attr",
        "raw_json",
    )
