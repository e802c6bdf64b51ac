"""Parse the first table of each page in an HTML column into rows and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.functions.html import (
    cell_text,
    make_headers_unique,
    extract_first_table_rows,
    extract_row_cells,
)


def extract_first_tables(pages: DataFrame, key: str, html_col: str) -> DataFrame:
    """Extract each page's first table as unique ``headers`` from its top row and the HTML of its ``body`` rows."""
    rows = F.col("_rows")
    return (
        pages.select(key, extract_first_table_rows(F.col(html_col)).alias("_rows"))
        .select(
            key,
            rows,
            F.transform(extract_row_cells(F.get(rows, 0)), cell_text).alias("_names"),
        )
        .select(
            key,
            make_headers_unique(F.col("_names")).alias("headers"),
            F.slice(rows, 2, F.size(rows)).alias("body"),
        )
    )


def explode_body_rows(tables: DataFrame) -> DataFrame:
    """Explode ``body`` from ``extract_first_tables`` into rows with a zero-based ``row_no`` and HTML ``cells``."""
    # posexplode_outer stops Spark from inferring a non-empty array filter, which would parse every page again.
    rows = tables.selectExpr("*", "posexplode_outer(body) AS (row_no, _row)").filter(
        "row_no IS NOT NULL"
    )
    return rows.withColumn("cells", extract_row_cells(F.col("_row"))).drop(
        "body", "_row"
    )


def extract_table_cells(pages: DataFrame, key: str, html_col: str) -> DataFrame:
    """Return ``row_no``, ``col_no``, ``header`` and ``cell`` text for every body cell of each page's first table."""
    cells = explode_body_rows(extract_first_tables(pages, key, html_col)).selectExpr(
        "*", "posexplode_outer(cells) AS (col_no, _cell)"
    )
    return cells.filter("col_no IS NOT NULL").select(
        key,
        "row_no",
        "col_no",
        F.expr("get(headers, col_no) AS header"),
        cell_text(F.col("_cell")).alias("cell"),
    )
