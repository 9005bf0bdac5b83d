"""Tests for consolidating the four sales sources. All sales and corrupted lines are synthetic."""

from collections import Counter

import pytest

from tests import made_up
from tests.brute_force import expected
from tests.brute_force.tables import is_valid
from tests.comparing import assert_same_rows
from tillstats.plans import consolidation
from tillstats.plans.analysis import STAGES, Analysis
from tillstats.plans.consolidation import CONSOLIDATED_SALES
from tillstats.plans.preprocessing import prepare_sales
from tillstats.queries.ingest import consolidate_sales
from tillstats.storage.scratch import materialize_sized


def _make_csv_content(*receipts):
    return "\n".join(
        [
            made_up.HEADER,
            *(
                made_up.line_of(made_up.make_sale(boleta=receipt))
                for receipt in receipts
            ),
        ]
    )


@pytest.fixture(scope="module")
def overlapping(spark, tmp_path_factory):
    """Return the output folder and consolidated sales for sources that duplicate sales from earlier sources."""
    folder = tmp_path_factory.mktemp("overlapping")
    history = [
        {"row_no": 9, **made_up.make_sale(boleta=1, canal=" pos")},
        {"row_no": 4, **made_up.make_sale(boleta=1)},
    ]
    lines = [
        {"file_id": 7, "line_no": n, "line_text": line}
        for n, line in enumerate(_make_csv_content(3, 1, 2).split("\n"))
    ]
    uploads = [
        made_up.make_upload(1, _make_csv_content(2, 5, 4), received=6),
        made_up.make_upload(2, _make_csv_content(6, 8), received=5),
        made_up.make_upload(3, "", received=7),
    ]
    messages = [
        {
            "message_id": message_id,
            "received_at": made_up.timestamp_at_day(1),
            **made_up.make_sale(boleta=receipt),
        }
        for message_id, receipt in [(30, 6), (20, 6), (20, 6), (10, 4)]
    ]
    tables = {
        "ventas": history,
        "ventas_csv": lines,
        "reportes_csv": uploads,
        "ventas_feed": messages,
    }
    for table, rows in tables.items():
        made_up.write_table(folder, table, rows)
    return folder / "out", consolidate_sales(spark, str(folder), f"{folder}/out")


def test_deduplicates_by_source_priority_and_skips_superseded_files(overlapping):
    assert sorted(
        overlapping[1].select("row_no", "source_table", "source_id", "boleta").collect()
    ) == [
        (1, "ventas", 4, 1),
        (2, "ventas", 9, 1),
        (3, "ventas_csv", 7, 3),
        (4, "ventas_csv", 7, 2),
        (5, "reportes_csv", 1, 5),
        (6, "reportes_csv", 1, 4),
        (7, "ventas_feed", 20, 6),
    ]


def test_row_numbering_materializes_one_row_per_block(
    spark, either_way, tmp_path, monkeypatch
):
    row_nos = [-(2**63), *range(-128, 3000), 2**63 - 1]
    history = [
        {"row_no": row_no, **made_up.make_sale(boleta=row_no if row_no % 7 else 0)}
        for row_no in row_nos
    ]
    for table, rows in {
        "ventas": history,
        "ventas_csv": [],
        "reportes_csv": [],
        "ventas_feed": [],
    }.items():
        made_up.write_table(tmp_path, table, rows)
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize_sized(df))
        return materialized[-1]

    monkeypatch.setattr(consolidation, "materialize_sized", materialize_spy)
    sales_df = consolidate_sales(spark, str(tmp_path), f"{tmp_path}/out")
    deduplicated_row_nos = [
        row_no for row_no in row_nos if row_no % 7 or row_no == -126
    ]
    assert sorted(sales_df.select("row_no", "source_id").collect()) == list(
        enumerate(deduplicated_row_nos, 1)
    )
    assert [table.rows for table in materialized] == [
        len({row_no // 64 for row_no in deduplicated_row_nos})
    ]


def test_analysis_of_consolidated_table_keeps_rows_identical_after_normalization(
    spark, overlapping, tmp_path
):
    folder, sales_df = overlapping
    stages = {name: STAGES[name] for name in ("load", "preprocess", "series")}
    run = Analysis(spark, f"{folder}/{CONSOLIDATED_SALES}", str(tmp_path)).run(stages)
    columns = ["fecha", "canal", "fecha_nacimiento"]
    assert_same_rows(
        run.prepared_sales().select("row_no", *columns),
        sales_df.select("row_no", *columns),
    )
    assert_same_rows(
        prepare_sales(sales_df, columns).sales, sales_df.select("row_no", *columns)
    )


def test_row_counts_reconcile_and_rejections_are_quarantined_with_source(
    spark, odd, tmp_path
):
    consolidate_sales(spark, odd.folder, str(tmp_path))
    output_counts = Counter(
        sale["source_table"] for sale in expected.consolidate_sales(odd)
    )
    expected_counts = set()
    for source, rows in expected.rows_by_source(odd).items():
        n_valid = sum(is_valid(row) for _, row in rows)
        expected_counts.add(
            (
                source,
                len(rows),
                len(rows) - n_valid,
                n_valid - output_counts[source],
                output_counts[source],
            )
        )
    assert set(spark.read.parquet(f"{tmp_path}/sources").collect()) == expected_counts

    rejected = [
        ("ventas_csv", line["file_id"], line["line_no"], line["reason"])
        for line in odd.exports[1]
    ]
    for *_, file in odd.store_days.values():
        rejected += [
            ("reportes_csv", file["file_id"], line["line_no"], line["reason"])
            for line in file["rejections"]
        ]
    rejected += [
        ("reportes_csv", file["file_id"], 0, "empty_file")
        for file in odd.uploads
        if not file["file_bytes"]
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "source_table", "file_id", "line_no", "reason"
    )
    assert sorted(quarantine_df.collect()) == sorted(rejected)
