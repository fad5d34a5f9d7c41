"""Parse tabular JSON responses (``resultSets`` of ``headers`` and ``rowSet``) while preserving cell types.

With a string schema, ``from_json`` cannot distinguish the number 0 from the string ``"0"``, rewrites ``1.50``
as ``1.5`` and ignores trailing text. Each scalar is therefore tagged with its type before parsing: strings get
a colon prefix, and numbers become strings with a colon suffix. A *cell* is one such tagged value, and the
``cell_*`` expressions decode it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_MARKER = ":"
# The lookbehinds prevent retrying a failed match from within the same token, which would take quadratic time.
_STRING_PATTERN = r'"(?<!\\")((?:[^"\\]++|\\.)*+)"'
# A number used as an object key is left untagged so that it remains a syntax error.
_NUMBER_PATTERN = r"(?<![0-9])(-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![ \t\r\n]*+:)"
_ZERO_PATTERN = r"^-?0(?:[.]0+)?(?:[eE][+-]?[0-9]+)?:\z"
_END_SENTINEL = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response(payload: Column) -> Column:
    """Parse a payload into an array whose first cell is the document. Validate with :func:`is_complete` before use."""
    tagged = F.regexp_replace(
        payload, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{_TYPE_MARKER}$1"'
    )
    # A payload cannot produce an untagged string, so reaching the sentinel proves it was fully parsed.
    return F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )


def is_complete(response: Column) -> Column:
    """Check whether :func:`parse_response` parsed exactly one JSON document. Never returns null."""
    return (F.array_size(response) == 2) & F.get(response, 1).eqNullSafe(_END_SENTINEL)


def extract_result_sets(response: Column) -> Column:
    """Return the ``resultSets`` elements as cells, or null if the array is missing or the response is incomplete."""
    document = F.from_json(
        F.get(response, 0), f"`{_TYPE_MARKER}resultSets` array<string>"
    )
    return F.when(is_complete(response), document[f"{_TYPE_MARKER}resultSets"])


def parse_result_set(cell: Column) -> Column:
    """Return a struct of ``name`` (a cell), ``headers`` and ``rows`` (arrays of cells, or null if not arrays)."""
    schema = f"`{_TYPE_MARKER}name` string, `{_TYPE_MARKER}headers` array<string>, `{_TYPE_MARKER}rowSet` array<string>"
    return F.from_json(cell, schema).cast(
        "struct<name:string,headers:array<string>,rows:array<string>>"
    )


def parse_row(cell: Column) -> Column:
    """Parse a row into an array of cells. Return null if the row is not an array."""
    return F.from_json(cell, "array<string>")


def encode_string_cell(text: str) -> str:
    """Encode ``text`` as a tagged string cell."""
    return _TYPE_MARKER + text


def truncate_and_reverse(values: Column, other: Column) -> Column:
    """Truncate ``values`` to the length of ``other`` and reverse it, so that a search finds the last occurrence."""
    return F.reverse(F.slice(values, 1, F.array_size(other)))


def get_cell_by_header(headers: Column, cells: Column, name: str) -> Column:
    """Return the cell for the last occurrence of header ``name``, after truncating both arrays to equal length."""
    position = F.array_position(
        truncate_and_reverse(headers, cells), encode_string_cell(name)
    )
    return cell_at(truncate_and_reverse(cells, headers), position)


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at a 1-based ``array_position`` result, or null if there was no match."""
    return F.get(cells, position.cast("int") - 1)


def is_string(cell: Column) -> Column:
    return cell.startswith(_TYPE_MARKER)


def cell_type(cell: Column) -> Column:
    """Return the cell's type: ``'null'``, ``'string'``, ``'number'``, ``'boolean'`` or ``'nested'``."""
    return (
        F.when(cell.isNull(), "null")
        .when(is_string(cell), "string")
        .when(cell.endswith(_TYPE_MARKER), "number")
        .when(cell.isin("true", "false"), "boolean")
        .otherwise("nested")
    )


def cell_text(cell: Column) -> Column:
    """Return the decoded string, the original numeric literal, ``'true'`` or ``'false'``; null for other cells."""
    return (
        F.when(is_string(cell), F.substr(cell, F.lit(2)))
        .when(cell.endswith(_TYPE_MARKER), F.substring_index(cell, _TYPE_MARKER, 1))
        .when(cell.isin("true", "false"), cell)
    )


def text_length(cell: Column) -> Column:
    """Return the length of a string or number cell in code points, excluding the type marker."""
    return F.length(cell) - len(_TYPE_MARKER)


def is_true_or_nested(cell: Column) -> Column:
    return F.ascii(cell).isin(*map(ord, "t[{"))


def is_blank(cell: Column) -> Column:
    """Return true for null, the empty string, ``false`` and the number 0. The string ``"0"`` is not blank."""
    return (
        cell.isNull()
        | cell.isin(encode_string_cell(""), "false")
        | cell.rlike(_ZERO_PATTERN)
    )
