"""Parse flat HTML tables from a column of HTML pages.

The patterns use possessive quantifiers to avoid stack overflows on long pages. An element without a closing tag extends
to the next element of the same type. Nested tables, rowspan and colspan are not handled specially.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities to decode. The ampersand comes last to avoid double decoding.
ENTITIES = (
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&amp;", "&"),
)

# Matches the rest of a tag after its name. A quoted attribute value may contain ">".
_TAG_END = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*+>"""
_ANY_TAG = rf"<[A-Za-z/!?]{_TAG_END}"


def _tag_content_pattern(tag: str) -> str:
    return rf"<{tag}(?:>|[\s/]{_TAG_END})([^<]*(?:<(?!/?{tag}[\s/>])[^<]*)*+)"


def extract_first_table_rows(html: Column) -> Column:
    """Return the inner HTML of each row in the page's first table, or an empty array if there is no table."""
    table = F.regexp_extract(html, _tag_content_pattern("(?i:table)"), 1)
    return F.regexp_extract_all(table, F.lit(_tag_content_pattern("[tT][rR]")))


def extract_row_cells(row: Column) -> Column:
    """Return the inner HTML of each cell in a row."""
    return F.regexp_extract_all(row, F.lit(_tag_content_pattern("[tT][dDhH]")))


def cell_text(cell: Column) -> Column:
    """Return a cell's text with tags stripped, entities decoded and whitespace normalised, or null if it is empty."""
    text = F.when(cell.contains("<"), F.regexp_replace(cell, _ANY_TAG, "")).otherwise(
        cell
    )
    for entity, character in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.nullif(F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(""))


def make_headers_unique(headers: Column) -> Column:
    """Append the suffix ``.n`` to the nth duplicate of each name in an array of headers."""

    def suffix_duplicate(header: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(headers, 1, index), lambda x: x == header)
        )
        return F.when(
            prior_count > 0, F.concat(header, F.lit("."), prior_count.cast("string"))
        ).otherwise(header)

    return F.transform(headers, suffix_duplicate)


def extract_cell_number(text: Column) -> Column:
    """Return the text without thousands separators if it is an unsigned number below one billion, otherwise null."""
    return F.regexp_substr(
        F.replace(text, F.lit(",")), F.lit(r"\A[0-9]{1,9}(?:\.[0-9]+)?\z")
    )
