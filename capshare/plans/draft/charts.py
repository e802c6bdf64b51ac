"""Value charts mapping each overall pick to a value: the standard chart and those parsed from saved web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.html import extract_cell_number, cell_text
from capshare.functions.numeric import nan_to_null
from capshare.operators.html_tables import (
    explode_body_rows,
    extract_first_tables,
    extract_table_cells,
)
from capshare.operators.reshape import filter_not_null, unpivot_groups
from capshare.operators.skew import repartition_to_cores
from capshare.sources.schemas import chart_column_pairs
from capshare.sources.scratch import materialize
from capshare.sources.tables import read_table

INITIAL_PAGE_LIMIT = 8


def unpivot_chart(wide_chart: DataFrame) -> DataFrame:
    """Unpivot a wide chart to one row per complete ``pick`` and ``fs_val`` pair. Duplicate picks are preserved."""
    pairs = unpivot_groups(
        wide_chart, chart_column_pairs("pick", "value", "_"), ["pick", "fs_val"]
    )
    return filter_not_null(
        pairs.select(F.expr("try_cast(pick AS INT) AS pick"), nan_to_null("fs_val")),
        "pick",
        "fs_val",
    )


def extract_charts(pages: DataFrame, key_col: str = "page_id") -> DataFrame:
    """Extract one row per numeric pair under the ``Pick`` and ``Value`` headers of each page's first table.

    Column indices are resolved once per page and cells are paired within each row, so no shuffle is needed.
    """
    header_pairs = chart_column_pairs("Pick", "Value", ".")
    indices_sql = ", ".join(
        f"CAST(array_position(headers, '{name}') - 1 AS INT)"
        for pair in header_pairs
        for name in pair
    )
    rows = explode_body_rows(
        extract_first_tables(pages, key_col, "html").selectExpr(
            key_col, f"array({indices_sql}) AS places", "body"
        )
    )
    pair_exprs = [
        (str(n), f"get(cells, places[{2 * n}])", f"get(cells, places[{2 * n + 1}])")
        for n in range(len(header_pairs))
    ]
    cells = unpivot_groups(
        rows, pair_exprs, ["pair_no", "pick", "fs_val"], keep=[key_col, "row_no"]
    )
    numbers = F.struct(
        *(
            extract_cell_number(cell_text(F.col(name))).alias(name)
            for name in ("pick", "fs_val")
        )
    )
    # The generator blocks pushdown of the filter below, which would otherwise clean every cell a second time.
    parsed = cells.select(
        key_col, "row_no", "pair_no", F.inline_outer(F.array(numbers))
    )
    casts = {
        "pick": F.expr("CAST(substring_index(pick, '.', 1) AS INT)"),
        "fs_val": F.expr("CAST(fs_val AS DOUBLE)"),
    }
    return filter_not_null(parsed, "pick", "fs_val").withColumns(casts)


def find_latest_chart(pages: DataFrame) -> tuple[int | None, DataFrame]:
    """Return the page ID and chart of the most recently fetched page that contains a chart.

    Returns None and an empty DataFrame if no page has one. The match is almost always among the most recent pages, so
    those are parsed first, with a full scan as the fallback.
    """
    newest_first = pages.select("fetched_at", "page_id").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    recent_page_ids = [page.page_id for page in newest_first.take(INITIAL_PAGE_LIMIT)]
    for candidates in (pages.filter(F.col("page_id").isin(recent_page_ids)), pages):
        keyed_pages = candidates.selectExpr(
            "struct(fetched_at, page_id) AS page", "html"
        )
        charts = materialize(extract_charts(keyed_pages, "page"))
        if (page_id := charts.selectExpr("max(page).page_id").first()[0]) is not None:
            break
    return page_id, charts.filter(F.col("page.page_id") == page_id).select(
        "pick", "fs_val"
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "chart_pages"), "page_id")


def pick_value_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standard chart and unpivot it into rows of pick and value."""
    return unpivot_chart(read_table(spark, data_dir, "value_chart"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of each saved page's first table, with unique header names."""
    return extract_table_cells(_read_pages(spark, data_dir), "page_id", "html")


def page_pick_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the value chart of every saved page as typed picks and values."""
    return extract_charts(_read_pages(spark, data_dir))
