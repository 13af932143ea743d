"""Parsing and validation of raw match, team and player documents."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame

from matchlake.functions.strict_json import parse_json_strict
from matchlake.operators.keys import first_per_key
from matchlake.operators.reuse import broadcast_if_small
from matchlake.sources.layouts import (
    COUNT_ONLY_ARRAY,
    TEXT,
    DocumentKind,
    Layout,
    ScalarType,
    to_spark_type,
)

# Sort columns that determine the first and latest payload.
ARRIVAL_ORDER = ["batch_id", "landed_as", "fetch_id"]

# Deduplication key for classified payloads; see ``classify_payloads``.
DEDUP_KEY = ["is_valid", "slot"]


def _limit_violation_exprs(struct_expr: str, layout: dict[str, Layout]) -> list[str]:
    """Return a SQL violation predicate per constrained field, including in nested structs."""
    violations = []
    for key, field_layout in layout.items():
        if isinstance(field_layout, dict):
            violations += _limit_violation_exprs(f"{struct_expr}.{key}", field_layout)
        elif isinstance(field_layout, ScalarType) and field_layout.limit:
            violations.append(
                f"NOT ({field_layout.limit.format(f'{struct_expr}.{key}')})"
            )
    return violations


def _invalid_field_paths_expr(value_expr: str, layout: Layout, prefix: str = "") -> str:
    """Build SQL listing the dotted paths of invalid fields in a string-typed struct or array."""
    if isinstance(layout, list):
        per_element = f"transform({value_expr}, element -> {_invalid_field_paths_expr('element', layout[0], prefix)})"
        return f"coalesce(flatten({per_element}), array())"
    fields_by_type, path_exprs = defaultdict(list), []
    for key, field_layout in layout.items():
        if field_layout in (TEXT, COUNT_ONLY_ARRAY):
            continue
        if isinstance(field_layout, ScalarType):
            fields_by_type[field_layout].append(f"'{prefix}{key}', {value_expr}.{key}")
        else:
            path_exprs.append(
                _invalid_field_paths_expr(
                    f"{value_expr}.{key}", field_layout, f"{prefix}{key}."
                )
            )
    for scalar_type, fields in fields_by_type.items():
        is_invalid = f"text IS NOT NULL AND {scalar_type.convert('text')} IS NULL"
        path_exprs.append(
            f"map_keys(map_filter(map({', '.join(fields)}), (path, text) -> {is_invalid}))"
        )
    return f"concat({', '.join(path_exprs)})"


def _with_string_parse(
    df: DataFrame, json_expr: str, layout: dict[str, Layout]
) -> DataFrame:
    """Add ``as_text`` (the document with all leaf fields as strings) and ``bad_fields``.

    Each nested field is parsed separately, so a schema mismatch in one doesn't mask the others.
    """
    scalar_fields = {
        key: field_layout
        for key, field_layout in layout.items()
        if isinstance(field_layout, ScalarType)
    }
    nested_keys = [key for key in layout if key not in scalar_fields]
    part_layouts = {"flat_part": scalar_fields} | {
        f"{key}_part": {key: layout[key]} for key in nested_keys
    }
    parse_exprs = [
        f"{parse_json_strict(json_expr, to_spark_type(part_layout, as_text=True))} AS {name}"
        for name, part_layout in part_layouts.items()
    ]
    fields = ", ".join(
        f"{'flat' if key in scalar_fields else key}_part.{key}" for key in layout
    )
    mismatch_exprs = [
        f"if({key}_part IS NULL, array('{key}'), array())" for key in nested_keys
    ]
    bad_fields = ", ".join(
        [*mismatch_exprs, _invalid_field_paths_expr("as_text", layout)]
    )
    return (
        df.selectExpr("*", *parse_exprs)
        .selectExpr("*", f"if(flat_part IS NULL, NULL, struct({fields})) AS as_text")
        .selectExpr(
            "*", f"if(as_text IS NULL, NULL, concat({bad_fields})) AS bad_fields"
        )
    )


def parse_and_validate(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Parse and validate ``raw_json`` without a shuffle, adding three columns:

    - ``doc``: the typed document, reliable only where ``reason`` is null;
    - ``reason``: null if valid, else ``empty``, ``not_object``, ``no_key`` or ``bad_value``;
    - ``bad_fields``: the dotted path of every value that doesn't conform to its type.

    Most documents parse directly with the typed schema. Only the rest fall back to the slower
    string parse, which distinguishes quoted numbers from invalid ones.
    """
    doc_type = to_spark_type(kind.layout)
    key_path = kind.key_path
    needs_fallback = " OR ".join(
        ["typed IS NULL", *_limit_violation_exprs("typed", kind.layout)]
    )
    typed_df = payloads.selectExpr(
        "*", f"{parse_json_strict('raw_json', doc_type)} AS typed"
    )
    result_expr = f"""struct(
        coalesce(typed, try_cast(as_text AS {doc_type})) AS doc,
        CASE
            WHEN raw_json IS NULL OR raw_json = '' THEN 'empty'
            WHEN typed IS NULL AND as_text IS NULL THEN 'not_object'
            WHEN typed.{key_path} IS NULL AND as_text.{key_path} IS NULL THEN 'no_key'
            WHEN size(bad_fields) > 0 THEN 'bad_value'
        END AS reason,
        bad_fields
    )"""
    parsed_df = _with_string_parse(
        typed_df, f"if({needs_fallback}, raw_json, NULL)", kind.layout
    )
    # The generator blocks predicate pushdown; with a plain projection, filters would parse again.
    return parsed_df.selectExpr(*payloads.columns, f"inline(array({result_expr}))")


def _fields(kind: DocumentKind) -> list[str]:
    """Return the select expressions that extract the document's columns from ``doc``."""
    parent_path = f"doc.{kind.key_path}".rpartition(".")[0]
    count_only_fields = [
        name for name, layout in kind.layout.items() if layout is COUNT_ONLY_ARRAY
    ]
    return [
        (
            f"array_size({parent_path}.{name}) AS {name}"
            if name in count_only_fields
            else f"{parent_path}.{name}"
        )
        for name in kind.columns
    ]


def parse_documents(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return valid payloads, including duplicates, with fetch metadata, raw JSON and fields."""
    valid_df = parse_and_validate(payloads, kind).filter("reason IS NULL")
    return valid_df.selectExpr(*ARRIVAL_ORDER, "fetched_at", "raw_json", *_fields(kind))


def deduplicate_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Keep the first document to arrive per key. Later versions are dropped, even if changed."""
    return first_per_key(documents, [kind.key], ARRIVAL_ORDER)


def parse_unique_documents(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the first valid document per key, ignoring any earlier invalid payloads."""
    return deduplicate_documents(parse_documents(payloads, kind), kind)


def classify_payloads(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return every payload with its parsed fields, its ``source`` and an ``is_valid`` flag.

    ``slot`` is used for deduplication, which keeps the first row. It holds the document key for
    valid payloads and the fetch id for invalid ones, which also have a ``reason``.
    """
    return parse_and_validate(payloads, kind).selectExpr(
        *payloads.columns,
        *_fields(kind),
        "reason",
        f"'{kind.name}' AS source",
        "reason IS NULL AS is_valid",
        f"if(reason IS NULL, doc.{kind.key_path}, fetch_id) AS slot",
    )


def deduplicate_classified(classified_df: DataFrame) -> DataFrame:
    """Keep the first valid document per key and one row per invalid fetch, in a single shuffle."""
    return first_per_key(classified_df, DEDUP_KEY, ARRIVAL_ORDER)


def _raw_key_expr(kind: DocumentKind) -> str:
    key_layout = reduce(
        lambda acc, name: {name: acc}, reversed(kind.key_path.split(".")), TEXT
    )
    return f"try_cast(from_json(raw_json, '{to_spark_type(key_layout)}').{kind.key_path} AS bigint)"


def extract_raw_keys(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Extract each payload's key without validation; much cheaper than ``parse_and_validate``."""
    return payloads.selectExpr(f"{_raw_key_expr(kind)} AS {kind.key}")


def filter_payloads_by_key(
    payloads: DataFrame, kind: DocumentKind, keys_df: DataFrame
) -> DataFrame:
    """Keep payloads whose raw key is in ``keys_df``, so that the rest can skip validation."""
    distinct_keys = broadcast_if_small(
        keys_df.selectExpr(f"{kind.key} AS claimed").distinct()
    )
    # The generator blocks pushdown of the join's null check, which would parse the JSON twice.
    keyed_payloads = payloads.selectExpr(
        "*", f"explode(array({_raw_key_expr(kind)})) AS claimed"
    )
    return keyed_payloads.join(distinct_keys, "claimed", "left_semi").drop("claimed")
