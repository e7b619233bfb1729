"""Render the stakeholder report as Markdown.

The return analysis lists every product that meets the minimum order count, so Spark builds the
report and writes it as sorted text files, like any other result.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.operators.ordering import with_position
from orderloom.reports import display
from orderloom.reports.layout import RESULT_SPECS
from orderloom.sinks.tables import replacing

# The results required to build the report.
REPORTED_RESULTS = ("kpis", "monthly", "top_products", "returns")


def _format_table_header(title: str, *headers: str) -> list[str]:
    return [
        "",
        f"## {title}",
        "",
        f"| {' | '.join(headers)} |",
        "|" + " --- |" * len(headers),
    ]


def _build_section_headers(generated_at: datetime) -> dict[str, list[str]]:
    """Return the header lines of each section, keyed by section name in report order."""
    return {
        "title": [
            "# Order report",
            "",
            f"**Generated:** {generated_at:%Y-%m-%d %H:%M}",
        ],
        "kpi_table": _format_table_header("Headline figures", "Metric", "Value"),
        "monthly_table": _format_table_header(
            "Month by month",
            "Month",
            "Orders",
            "Gross revenue",
            "Net revenue",
            "Return rate",
        ),
        "month_extremes": [""],
        "product_table": _format_table_header(
            "Products with the highest net revenue",
            "Product",
            "Category",
            "Units",
            "Gross",
            "Net",
        ),
        "returns_table": _format_table_header(
            "Returns by product",
            "Product",
            "Category",
            "Orders",
            "Returns",
            "Return rate",
        ),
        "notes": [
            "",
            "## Reading and renewing this report",
            "",
            "- Gross revenue is after discounts; net revenue also takes off shipping.",
            "- Returned orders stay in both. A return rate is the share of order rows returned.",
            "- To renew this report, run `orderloom refresh` on the newest export. That also "
            "writes the figures and the chart data as CSV.",
        ],
    }


def _null_to_empty(cell: Column | str) -> Column:
    return F.coalesce(cell, F.lit(""))


def _format_table_row(*cells: Column | str) -> Column:
    return F.concat(
        F.lit("| "), F.concat_ws(" | ", *map(_null_to_empty, cells)), F.lit(" |")
    )


def _build_section(
    name: str, df: DataFrame, text: Column, rank: Column, *keys: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        text.alias("line_text"),
        rank.cast(TOTAL_AMOUNT_TYPE).alias("rank"),
        F.array(*keys).cast("array<string>").alias("keys"),
    )


def _line_order() -> list[Column]:
    return [F.desc("rank"), F.asc("keys")]


def build_report_lines(results: Mapping[str, DataFrame]) -> DataFrame:
    """Build the report's data lines, with ``rank`` and ``keys`` for sorting within each section.

    Nulls are rendered as empty strings.
    """

    def build_table_section(section: str, result_name: str) -> DataFrame:
        spec = RESULT_SPECS[result_name]
        rank = F.col(spec.ranked_by) if spec.ranked_by else F.lit(0)
        text = _format_table_row(*display.cells(result_name))
        return _build_section(section, results[result_name], text, rank, *spec.keys)

    kpi_df = display.kpi_table(results["kpis"])
    extremes_text = F.format_string(
        "**Best month:** %s  |  **Weakest month:** %s",
        _null_to_empty("best_month"),
        _null_to_empty("worst_month"),
    )
    sections = [
        _build_section(
            "kpi_table",
            kpi_df,
            _format_table_row("metric", "value"),
            -F.col("position"),
        ),
        build_table_section("monthly_table", "monthly"),
        _build_section(
            "month_extremes",
            display.month_extremes(results["monthly"]),
            extremes_text,
            F.lit(0),
        ),
        build_table_section("product_table", "top_products"),
        build_table_section("returns_table", "returns"),
    ]
    return reduce(DataFrame.union, sections)


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return the data lines with a 1-based ``line_no`` within each section."""
    numbered_df = with_position(lines_df, ["section"], _line_order(), "line_no")
    return numbered_df.select("section", "line_no", "line_text")


def write_report(
    lines_df: DataFrame, path: str, generated_at: datetime | None = None
) -> None:
    """Write the report, timestamped to the minute, overwriting any previous one.

    Concatenating the part files under ``path`` in filename order gives the full report; a short
    report is a single file.
    """
    section_headers = _build_section_headers(generated_at or datetime.now())
    header_structs = [
        F.struct(
            F.lit(section).alias("section"), F.lit("\n".join(lines)).alias("line_text")
        )
        for section, lines in section_headers.items()
    ]
    headers_df = lines_df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(*header_structs))
    )
    section_no = F.array_position(F.lit(list(section_headers)), F.col("section"))
    is_data_line = F.col("keys").isNotNull()
    report_df = lines_df.unionByName(headers_df, allowMissingColumns=True)
    sorted_df = report_df.orderBy(section_no, is_data_line, *_line_order())
    with replacing(lines_df.sparkSession, path):
        sorted_df.select("line_text").write.mode("overwrite").text(path)
