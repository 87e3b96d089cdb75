"""Parse the first table of an HTML page with JVM regular expressions.

Constituent lists are flat tables, so merged cells and nested tables get no special handling.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from worthline.functions.reuse import built_once
from worthline.functions.text import clean_text

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT_OR_TAG = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<(?<raw>script|style)(?=[\s>]).*?</\k<raw>\s*>",
        rf"(?<start></?(?:table|tr|td|th))(?=[\s/>]){_ATTRIBUTES}(?<end>>)",
        rf"</?[a-z]{_ATTRIBUTES}>",
    ]
)
# The lookahead quickly skips text and attribute-free row and cell tags, which need no rewriting.
_MARKUP = rf"(?is)(?=<(?!/?t[rdh]>))(?:{_COMMENT_OR_TAG})"
_TABLE = r"(?i)<table>(?:[^<]++|<(?!/table>))*+"
_ROW = r"(?i)<tr>((?:[^<]++|<(?!/?tr>))*+)"
_CELL = r"(?i)<t[dh]>((?:[^<]++|<(?!/?t[dh]>))*+)"
_ENTITY_OR_TEXT = r"&#?\w++;|&|[^&]++"
# HTML interprets numeric entities in this range as Windows-1252 characters.
_WINDOWS_1252_RANGE = range(0x80, 0xA0)


def extract_first_table(html: Column | str) -> Column:
    """Return the first table as an array of rows of raw cells, or null if the page has no table.

    Comments, scripts, attributes and all tags other than table, row and cell tags are stripped
    first, so that nothing inside them is mistaken for a row or a cell.
    """
    stripped_html = regexp_replace(html, _MARKUP, "${start}${end}")
    rows = regexp_extract_all(regexp_substr(stripped_html, lit(_TABLE)), lit(_ROW))
    return transform(rows, lambda row: regexp_extract_all(row, lit(_CELL)))


@built_once
def cell_texts(cells: Column | str) -> Column:
    """Decode entities and trim whitespace in an array of raw cells. Empty cells become null."""
    return transform(transform(cells, decode_entities), clean_text)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities. A bare ampersand, as in ``AT&T``, is preserved."""
    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    decoded = array_join(transform(tokens, _decode_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    digits = btrim(piece, lit("&#xX;"))
    code_point = (
        when(piece.rlike(r"^&#\d+;"), digits)
        .when(piece.rlike(r"^&#[xX]\p{XDigit}{1,8};"), conv(digits, 16, 10))
        .try_cast("int")
    )
    is_reserved = code_point.between(
        _WINDOWS_1252_RANGE[0], _WINDOWS_1252_RANGE[-1]
    ) | code_point.between(0xD800, 0xDFFF)
    is_decodable = code_point.between(1, 0x10FFFF) & ~is_reserved
    character = when(
        is_decodable, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    decoded = coalesce(character, try_element_at(_entity_map(), piece), piece)
    return when(piece.startswith("&"), decoded).otherwise(piece)


@built_once
def _entity_map() -> Column:
    """Map named and Windows-1252 entities to text. Lookups are linear, so common ones go first."""
    names = [
        "amp;",
        "nbsp;",
        "quot;",
        *html5,
        *(f"#{code_point};" for code_point in _WINDOWS_1252_RANGE),
    ]
    entities = {
        f"&{name}": unescape(f"&{name}") for name in names if name.endswith(";")
    }
    return from_json(lit(json.dumps(entities)), "map<string,string>")
