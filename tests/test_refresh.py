"""End-to-end refresh tests for uninterrupted and resumed runs. The malformed CSV line is synthetic."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from orderloom.plans.refresh import Refresh, refresh
from orderloom.plans.reload import reload_exports
from orderloom.reports.charts import CHARTS
from orderloom.reports.layout import RESULT_SPECS
from orderloom.reports.views import revenue_by_columns
from orderloom.schema import ORDER_COLUMNS
from orderloom.sinks.csv_files import write_csv
from orderloom.sources.csv_load import CorruptExportError, LoadReport
from tests.support import (
    CSV_HEADER,
    make_csv_line,
    get_file_mtimes,
    collect_rows,
    collect_row_strings,
    write_export,
)

GENERATED_TIMESTAMP_PATTERN = r"\*\*Generated:\*\* \d{4}-\d\d-\d\d \d\d:\d\d\n"


def read_part_files(folder):
    return "".join(
        path.read_text("utf-8") for path in sorted(Path(folder).glob("part-*"))
    )


def read_published_outputs(output_dir):
    """Return the text of every export, chart and the report, with the generation timestamp removed."""
    folders = [
        *output_dir.glob("data/*"),
        *output_dir.glob("charts/*"),
        output_dir / "report",
    ]
    return {
        str(f.relative_to(output_dir)): re.sub(
            GENERATED_TIMESTAMP_PATTERN, "", read_part_files(f)
        )
        for f in folders
    }


def is_complete(output_dir):
    return json.loads((output_dir / "progress.json").read_text())["complete"]


@pytest.fixture(scope="module")
def old_export(tmp_path_factory):
    line = make_csv_line(date="2020-05-05", product_name="Relic")
    return write_export(tmp_path_factory.mktemp("old") / "orders.csv", line, line)


@pytest.fixture(scope="module")
def new_export(tmp_path_factory):
    lines = [
        make_csv_line(),
        make_csv_line(order_id="O2", date="2024-02-01", units=20, returned="Yes"),
        '"',
    ]
    return write_export(tmp_path_factory.mktemp("new") / "orders.csv", *lines)


@pytest.fixture(scope="module")
def undisturbed(spark, new_export, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("undisturbed")
    assert refresh(spark, new_export, str(output_dir)) == LoadReport(2, 0, 1)
    return output_dir


def test_writes_every_export_and_chart(undisturbed):
    outputs = read_published_outputs(undisturbed)
    expected_names = {
        "report",
        *[f"data/{name}" for name in RESULT_SPECS],
        *[f"charts/{name}" for name in CHARTS],
    }
    assert outputs.keys() == expected_names
    assert outputs["data/by_segment"] == (
        "customer_segment,customers,orders,revenue,rev_per_customer\nRetail,1,2,2100.00,2100.00\n"
    )
    assert outputs["charts/monthly_series"] == (
        "month,revenue_k,net_revenue_k\n2024-01,0.10000,0.09000\n2024-02,2.00000,1.99000\n"
    )
    assert is_complete(undisturbed)


def test_report_contains_expected_sections_in_order(undisturbed):
    report = read_part_files(undisturbed / "report")
    expected_snippets = [
        "# Order report\n",
        "| Metric | Value |\n| --- | --- |\n| Total Orders | 2 |\n",
        "| Return Rate | 50.0% |\n\n## Month by month",
        "| 2024-01 | 1 | ₹100 | ₹90 | 0.0% |\n| 2024-02 | 1 | ₹2,000 | ₹1,990 | 100.0% |\n",
        "\n**Best month:** 2024-02  |  **Weakest month:** 2024-01\n",
        "| Lamp | Home | 21 | ₹2,100 | ₹2,080 |\n",
        "| Lamp | Home | 2 | 1 | 50.0% |\n",
        "## Reading and renewing this report",
    ]
    positions = [report.index(snippet) for snippet in expected_snippets]
    assert positions == sorted(positions)
    assert re.search(GENERATED_TIMESTAMP_PATTERN, report)


def test_resumed_run_over_stale_outputs_matches_uninterrupted_run(
    spark, old_export, new_export, undisturbed, tmp_path, monkeypatch
):
    def crash_in_monthly_export(df, path):
        write_csv(df.limit(1) if path.endswith("monthly") else df, path)
        if path.endswith("monthly"):
            raise OSError("storage is gone")

    refresh(spark, old_export, str(tmp_path))
    job = Refresh(spark, new_export, str(tmp_path), view_prefix="resumed_")
    job.run(until="orders")
    mtimes_after_load = get_file_mtimes(tmp_path / "orders")
    job.run(until="data/kpis")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr("orderloom.plans.refresh.write_csv", crash_in_monthly_export)
        job.run()
    assert not is_complete(tmp_path)

    assert job.run().load == LoadReport(2, 0, 1)
    assert is_complete(tmp_path)
    assert read_published_outputs(tmp_path) == read_published_outputs(undisturbed)
    assert get_file_mtimes(tmp_path / "orders") == mtimes_after_load
    assert spark.table("resumed_orders_enriched").count() == 2


def test_new_input_does_not_resume_previous_run(
    spark, old_export, new_export, undisturbed, tmp_path
):
    Refresh(spark, old_export, str(tmp_path)).run(until="data/monthly")
    refresh(spark, new_export, str(tmp_path), charts=False)
    expected = {
        name: text
        for name, text in read_published_outputs(undisturbed).items()
        if "charts" not in name
    }
    assert read_published_outputs(tmp_path) == expected


def test_missing_input_leaves_outputs_unchanged(spark, undisturbed, tmp_path):
    mtimes_before = get_file_mtimes(undisturbed)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh(spark, str(tmp_path / "absent.csv"), str(undisturbed))
    assert get_file_mtimes(undisturbed) == mtimes_before
    assert is_complete(undisturbed)


def test_rejects_output_path_inside_input(spark, tmp_path):
    Refresh(spark, f"{tmp_path}/export", f"{tmp_path}/export-outputs")
    with pytest.raises(ValueError, match="within the input"):
        Refresh(spark, f"file://{tmp_path}/export/", f"{tmp_path}/export/outputs")


@pytest.mark.parametrize(
    "given", ["orders/export_date=2025-12-31", "ord*/*", "data/kpis"]
)
def test_rejects_input_inside_output_without_deleting_it(spark, tmp_path, given):
    folders = ("orders/export_date=2025-12-31", "data/kpis")
    export_paths = [
        write_export(tmp_path / folder / "a.csv", make_csv_line()) for folder in folders
    ]
    with pytest.raises(ValueError, match="within an output"):
        refresh(spark, f"{tmp_path}/{given}", str(tmp_path))
    assert all(Path(export_path).exists() for export_path in export_paths)


def test_unmanaged_folder_fails_refresh_before_any_write(spark, new_export, tmp_path):
    write_export(
        tmp_path / "totals" / "export_date=2025-11-30" / "part-0.csv", make_csv_line()
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="totals"):
        refresh(spark, new_export, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("header", "lines"),
    [
        ("<p>made-up error page</p>", []),
        (CSV_HEADER, []),
        (CSV_HEADER, [make_csv_line(units="x")]),
    ],
    ids=["refused file", "no rows", "bad value"],
)
def test_corrupt_export_leaves_outputs_unchanged_and_complete(
    spark, undisturbed, tmp_path, header, lines
):
    def get_output_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(undisturbed).items()
            if "rejected" not in path.parent.name
        }

    mtimes_before = get_output_mtimes()
    export_path = write_export(tmp_path / "orders.csv", *lines, header=header)
    with pytest.raises(CorruptExportError):
        refresh(spark, export_path, str(undisturbed), max_refused_lines=0)
    assert get_output_mtimes() == mtimes_before
    assert is_complete(undisturbed)


def test_named_table_has_the_extra_columns_of_the_latest_export(
    spark, old_export, tmp_path
):
    extra_headers = ",Gift_Note,gift_note,Revenue,,odd `name`.x,source_file"
    line = make_csv_line(units="2.0") + ",Thanks,second,9,9,NA,f"
    write_export(tmp_path / "in" / "a.csv", line, header=CSV_HEADER + extra_headers)
    write_export(tmp_path / "in" / "b.csv", make_csv_line())
    options = {
        "table_name": "gifts",
        "view_prefix": "gift_",
        "lenient": True,
        "charts": False,
    }
    load_report = refresh(spark, str(tmp_path / "in"), str(tmp_path / "out"), **options)

    assert spark.sql("SELECT max(gift_note) FROM gifts").first()[0] == "Thanks"
    assert "gift_note" in spark.read.parquet(str(tmp_path / "out" / "orders")).columns
    breakdown_df = revenue_by_columns(
        spark, "gift_orders_enriched", load_report.extra_columns
    )
    assert sorted(collect_row_strings(breakdown_df)) == [
        "gift_note,NULL,1,100.00,90.00",
        "gift_note,Thanks,1,200.00,190.00",
        "odd `name`.x,NULL,2,300.00,280.00",
        "source_file,NULL,1,100.00,90.00",
        "source_file,f,1,200.00,190.00",
    ]
    Refresh(spark, old_export, str(tmp_path / "out"), **options).run(until="table")
    assert spark.table("gifts").columns == list(ORDER_COLUMNS)
    assert collect_row_strings(spark.table("gifts").select("product_name")) == [
        "Relic",
        "Relic",
    ]


def test_reload_loads_each_export_once_and_updates_views(
    spark, old_export, new_export, tmp_path
):
    may, june = date(2024, 5, 31), date(2024, 6, 30)
    reload_exports(spark, {may: old_export}, str(tmp_path), "series_")
    assert spark.table("series_orders_enriched").first().month == "2020-05"

    history_df = reload_exports(
        spark, {june: new_export, may: "not read"}, str(tmp_path), "series_"
    )
    assert sorted(row[:3] for row in collect_rows(history_df)) == [
        (may, 2, 1),
        (june, 2, 2),
    ]
    assert spark.table("series_orders_enriched").filter("month < '2024'").isEmpty()
