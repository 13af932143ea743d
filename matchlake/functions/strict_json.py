"""Strict JSON parsing. Each function takes and returns a SQL expression string.

``from_json`` is permissive: it accepts single quotes, ignores text after the first value and
returns partial results. Loaders need to detect payloads that are malformed or don't fit the schema.
"""

import uuid

# Random, so it can't collide with anything in a payload.
_SENTINEL = uuid.uuid4().hex[:12]

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt'
)"""

# Captures the text up to the next unquoted number, then that number if it is a complete JSON value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+[,\]}])"
)


def escape_numbers(text: str) -> str:
    """Wrap JSON numbers in sentinel-tagged strings so parsing doesn't normalize 1.50 to 1.5."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"<{_SENTINEL}>$2<{_SENTINEL}>"')"""


def unescape_numbers(text: str) -> str:
    """Undo ``escape_numbers`` in a parsed value or a JSON fragment."""
    return f"""regexp_replace({text}, '"?<{_SENTINEL}>([^<]+)<{_SENTINEL}>"?', '$1')"""


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse text as exactly one well-formed JSON value of ``data_type``; return null otherwise.

    The text is embedded between two sentinel keys in an envelope object. Those are the only keys
    in the parsed result if and only if nothing precedes or follows the value.
    """
    envelope = (
        f"""concat('{{"parts":{{"{_SENTINEL}":', {text}, ',"{_SENTINEL}":null}}}}')"""
    )
    schema = f"parts map<string, {data_type}>, corrupt string"
    validated = f"""filter(
        array(from_json({envelope}, '{schema}', {_STRICT_OPTIONS})),
        parsed -> parsed.corrupt IS NULL AND map_keys(parsed.parts) = array('{_SENTINEL}', '{_SENTINEL}')
    )"""
    return f"get(map_values(get({validated}, 0).parts), 0)"


def split_json_array(text: str) -> str:
    """Split a JSON array into the JSON text of each element; null if it isn't a well-formed array.

    Spark strips the quotes from string elements, which could then be mistaken for objects, so a
    second parse as variants identifies the strings and re-quotes them.
    """
    return f"""zip_with(
        {parse_json_strict(text, "array<string>")},
        coalesce({parse_json_strict(text, "array<variant>")}, array()),
        (plain, typed) ->
            if(schema_of_variant(typed) = 'STRING', to_json(typed), coalesce(plain, 'null'))
    )"""


def parse_object_array(text: str, object_type: str) -> str:
    """Parse a JSON array of objects, replacing non-object elements with null."""
    return f"""coalesce(
        {parse_json_strict(text, f"array<{object_type}>")},
        transform({split_json_array(text)}, element -> {parse_json_strict("element", object_type)})
    )"""
