"""HTML table parsing with Spark regex functions, which keeps page data in the JVM.

Quantifiers are possessive or match single characters to avoid stack overflows on large pages.
Nested tables are not supported.
"""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null

# All Unicode whitespace characters, including non-breaking spaces.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NAME_END = r"(?=[\s/>])"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?>>|(?:[^<>=]++|=\s*+{_QUOTED}?+)*+>)"
_ROW_OR_CELL_TAG = rf"/?t[dhr]{_NAME_END}"
_HIDDEN_CONTENT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
)
# Matches from a tag's start, or the previous match, through a quoted attribute containing "<".
_TAG_BEFORE_MARKUP_VALUE = (
    r"""(?<tag>(?:<[a-z]|\G(?<=["']))(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["'])))*+)"""
    rf"=\s*+{_QUOTED}"
)
_MAYBE_MARKUP_VALUE = r"""=\s*+(?:"[^"<]*+|'[^'<]*+)<"""
_INLINE_TAG = rf"(?i)<(?!{_ROW_OR_CELL_TAG})/?[a-z]{_TAG_REST}"
_ROW_START = rf"(?i)<tr{_NAME_END}{_TAG_REST}"
_CELL_START = rf"(?i)<t[dh]{_NAME_END}"
_CELL = rf"{_CELL_START}{_TAG_REST}([^<]*+(?:<(?!{_ROW_OR_CELL_TAG})[^<]*+)*+)"
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[0-9a-zA-Z]*+;?|[^&]++"

# HTML decodes numeric entities 128 to 159 as Windows-1252.
_CP1252_CHARACTERS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}

# Legacy entities that need no semicolon and may be followed directly by text, longest first.
_UNTERMINATED_ENTITY = "^&(?:{})".format(
    "|".join(
        sorted(
            (name for name in html5 if not name.endswith(";")), key=len, reverse=True
        )
    )
)


def extract_table_html(page: Column, table_id: str | None = None) -> Column:
    """Extract the inner HTML of the first table, or of the first table with the given id.

    Comments, scripts and styles are ignored. Returns an empty string if no table matches.
    """
    id_lookahead = ""
    if table_id is not None:
        id_pattern = f"(?-i:{re.escape(table_id)})"
        id_lookahead = _attribute_lookahead(
            "id", rf"""(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}(?=[\s>]))"""
        )
    return F.regexp_extract(
        _strip_hidden_content(page), _element_pattern("table", id_lookahead), 1
    )


def extract_all_tables_html(page: Column) -> Column:
    """Like :func:`extract_table_html`, but return an array with the inner HTML of every table."""
    return F.regexp_extract_all(
        _strip_hidden_content(page), F.lit(_element_pattern("table")), 1
    )


def row_markup(table: Column) -> Column:
    """Return the HTML of the last header row and the body rows, keeping only cell tags.

    The header element is always present, but like any other row it may contain no cells.
    """
    return F.concat(
        F.slice(_extract_section_rows(table, "thead"), -1, 1),
        _extract_section_rows(table, "tbody"),
    )


def bare_row_markup(table: Column) -> Column:
    """Like :func:`row_markup` without thead/tbody: data starts at the first row with a ``td``."""

    def slice_from_last_header(rows: Column) -> Column:
        first_data_pos = F.array_position(F.transform(rows, has_data_cell), True).cast(
            "int"
        )
        header_and_body = F.slice(
            F.array_prepend(rows, ""), first_data_pos, F.size(rows) + 1
        )
        return F.when(first_data_pos > 0, header_and_body).otherwise(F.lit([""]))

    rows = F.split(F.regexp_replace(table, _INLINE_TAG, ""), _ROW_START)
    return F.transform(F.array(_filter_rows_with_cells(rows)), slice_from_last_header)[
        0
    ]


def extract_header_html(table: Column, rows_up: int) -> Column:
    """Return the header row ``rows_up`` rows above the last one, or an empty string if absent."""
    header_row = F.try_element_at(
        _filter_rows_with_cells(_extract_section_rows(table, "thead")),
        F.lit(-1 - rows_up),
    )
    return F.coalesce(header_row, F.lit(""))


def extract_cell_texts(row: Column) -> Column:
    """Extract a row's decoded, trimmed cell values, expanding colspans. Blank cells become null."""
    contents = F.regexp_extract_all(row, F.lit(_CELL), 1)
    colspan = _attribute_lookahead("colspan", r"""["']?\s*+([0-9]++)""")
    spans = F.regexp_extract_all(
        row, F.lit(f"{_CELL_START}(?:{colspan})?{_TAG_REST}"), 1
    )
    expanded = F.flatten(F.zip_with(contents, spans, _expand_colspan))
    cells = F.when(row.rlike("(?i)colspan"), expanded).otherwise(contents)
    texts = F.transform(
        cells, lambda cell: F.btrim(decode_entities(cell), F.lit(_WHITE_SPACE))
    )
    return F.transform(texts, empty_to_null)


def has_data_cell(row: Column) -> Column:
    """Check whether a row contains at least one ``td`` cell."""
    return row.rlike(rf"(?i)<td{_NAME_END}")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown names unchanged."""
    entities = {"&" + name: html5[name] for name in sorted(html5, key=len)}
    entity_map = F.from_json(F.lit(json.dumps(entities)), "map<string,string>")

    def decode_token(token: Column) -> Column:
        prefix = F.regexp_extract(token, _UNTERMINATED_ENTITY, 0)
        prefix_decoded = F.concat(
            F.try_element_at(entity_map, prefix), F.substr(token, F.length(prefix) + 1)
        )
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(
                F.coalesce(F.try_element_at(entity_map, token), prefix_decoded, token)
            )
        )

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _strip_hidden_content(page: Column) -> Column:
    """Remove comments, scripts, styles and attribute values that look like markup."""
    slow_path = F.regexp_replace(
        page, f"{_HIDDEN_CONTENT}|{_TAG_BEFORE_MARKUP_VALUE}", "${tag}"
    )
    fast_path = F.regexp_replace(page, _HIDDEN_CONTENT, "")
    return F.when(page.rlike(_MAYBE_MARKUP_VALUE), slow_path).otherwise(fast_path)


def _filter_rows_with_cells(rows: Column) -> Column:
    return F.filter(rows, lambda row: row.rlike(_CELL_START))


def _element_pattern(tag: str, lookahead: str = "") -> str:
    """Build a regex that captures an element's inner HTML in group 1."""
    content = rf"[^<]*+(?:<(?!/{tag}{_NAME_END})[^<]*+)*+"
    return rf"(?i)<{tag}{_NAME_END}{lookahead}{_TAG_REST}({content})"


def _attribute_lookahead(name: str, value_pattern: str) -> str:
    """Build a lookahead, placed after the tag name, for an attribute matching ``value_pattern``."""
    other_attribute = (
        rf"\s*+(?!{name}\s*+=)[^\s=<>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
    )
    return rf"(?=(?:{other_attribute})*+\s*+{name}\s*+=\s*+{value_pattern})"


def _extract_section_rows(table: Column, section: str) -> Column:
    """Extract the row HTML from every ``section`` element, keeping only cell tags."""
    markup = F.array_join(
        F.regexp_extract_all(table, F.lit(_element_pattern(section)), 1), ""
    )
    return F.split(F.regexp_replace(markup, _INLINE_TAG, ""), _ROW_START)


def _expand_colspan(content: Column, span: Column) -> Column:
    return F.array_repeat(content, F.greatest(span.try_cast("int"), F.lit(1)))


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.btrim(entity, F.lit("&#xX;"))
    from_hex = F.when(digits.rlike(r"\A0*.{1,6}\z"), F.conv(digits, 16, 10))
    code_point = (
        F.when(entity.rlike("[xX]"), from_hex).otherwise(digits).try_cast("int")
    )
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    character = F.translate(
        character, "".join(_CP1252_CHARACTERS), "".join(_CP1252_CHARACTERS.values())
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
