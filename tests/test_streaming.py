"""Check that each streaming job matches the brute-force result despite out-of-order micro-batches and a crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.brute_force import expected
from tests.comparing import assert_same_rows
from tillstats.sources.tables import FEED, SALES, UPLOADS
from tillstats.storage.incremental import KeyedTable
from tillstats.streaming.feed import ChannelSeries, StoreDailyTotals, StoreMoments
from tillstats.streaming.monitoring import CustomerFrequency, ModelErrors, OutlierAlerts
from tillstats.streaming.uploads import StoreFileTotals


@pytest.mark.parametrize(
    ("kind", "table", "needs_history", "wanted"),
    [
        (StoreFileTotals, UPLOADS, False, expected.stream_store_files),
        (StoreDailyTotals, FEED, False, expected.stream_store_daily_totals),
        (ChannelSeries, FEED, False, expected.stream_channel_series),
        (StoreMoments, FEED, False, expected.stream_store_moments),
        (CustomerFrequency, FEED, True, expected.stream_customer_frequency),
        (OutlierAlerts, FEED, True, expected.stream_outlier_alerts),
        (ModelErrors, FEED, True, expected.stream_model_errors),
    ],
)
def test_result_is_unaffected_by_order_batching_and_crash(
    spark, odd, tmp_path, kind, table, needs_history, wanted
):
    class CrashingJob(kind):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1:
                raise ConnectionError("simulated crash after the tables were written")

    rows = odd.rows(table.name)
    history_df = SALES.read(spark, odd.folder)
    random.Random(4).shuffle(rows)
    for part in (0, 1):
        made_up.write_table(tmp_path, table.name, rows[part::3], f"part-{part}")
    source = table.stream(spark, str(tmp_path), files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        CrashingJob(history_df if needs_history else spark, f"{tmp_path}/job").catch_up(
            source
        )

    # Restart with an empty history so the job must rely on the state persisted by the first run.
    made_up.write_table(tmp_path, table.name, rows[2::3], "part-2")
    assert_same_rows(
        kind(
            history_df.limit(0) if needs_history else spark, f"{tmp_path}/job"
        ).catch_up(source),
        wanted(odd),
    )
    assert not spark.streams.active
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_sale_is_reclassified_by_on_time_duplicate(spark, tmp_path):
    job = StoreDailyTotals(spark, f"{tmp_path}/job")
    sale = made_up.make_sale(fecha=str(made_up.FIRST_DAY))
    # The one-day grace period ends at local midnight, three hours after midnight UTC.
    deadline = 2 + 3 / 24
    states = []
    for message_id, arrival in enumerate([deadline, deadline - 1e-4]):
        message = {
            "message_id": message_id,
            "received_at": made_up.timestamp_at_day(arrival),
            **sale,
        }
        made_up.write_table(tmp_path, FEED.name, [message], f"part-{message_id}")
        states.append(
            (
                job.catch_up(FEED.stream(spark, str(tmp_path))).first()[2:],
                job.late_sales().count(),
            )
        )
    assert states == [((0, 0, 1, 1000), 1), ((1, 1000, 0, 0), 0)]


def test_running_job_processes_new_files(spark, tmp_path):
    def write_message(message_id):
        message = {
            "message_id": message_id,
            "received_at": made_up.timestamp_at_day(30),
            **made_up.make_sale(boleta=message_id),
        }
        made_up.write_table(tmp_path, FEED.name, [message], f"part-{message_id}")

    write_message(0)
    job = StoreMoments(spark, f"{tmp_path}/job")
    query = job.start(FEED.stream(spark, str(tmp_path)), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_message(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().n == 2


def make_feed_messages(frame, sales):
    return frame(
        [
            (message_id, made_up.timestamp_at_day(400), *sale.values())
            for message_id, sale in enumerate(sales)
        ],
        FEED.schema,
    )


def test_crash_between_totals_and_fingerprint_writes_does_not_double_count(
    spark, frame, tmp_path, monkeypatch
):
    def crash(*_):
        raise ConnectionError("simulated crash")

    job = StoreMoments(spark, str(tmp_path))
    sales = [made_up.make_sale(monto_aplicado=1.0 + i) for i in range(6)]
    job.store(make_feed_messages(frame, sales[:3]), 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(job.seen, "upsert", crash)
        job.store(make_feed_messages(frame, sales[2:5]), 1)
    job.store(make_feed_messages(frame, sales[2:5]), 1)
    job.store(make_feed_messages(frame, sales), 2)
    assert job.read().select("n", "mean").collect() == [(6, 3.5)]


def test_small_batch_reads_only_affected_date_partitions_and_buckets(
    spark, frame, tmp_path, monkeypatch
):
    sales = [
        made_up.make_sale(
            fecha=f"{made_up.timestamp_at_day(i % 20):%Y-%m-%d} 12:00:00",
            codigo_cliente=f"c{i}",
        )
        for i in range(2000)
    ]
    job = CustomerFrequency(
        SALES.read(spark, made_up.write_sales(tmp_path, sales)),
        f"{tmp_path}/job",
        buckets=20,
    )
    rows_read, original_read = [], KeyedTable._read

    def read_and_count(table, folders):
        rows_read.append(original_read(table, folders).count())
        return original_read(table, folders)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_read", read_and_count)
        # A duplicate that arrives over a year late, and a new sale for the same day and customer.
        job.store(make_feed_messages(frame, [sales[0], sales[0] | {"boleta": 7}]), 0)
    assert rows_read == [100, pytest.approx(100, abs=40)]
    assert job.read().where("new_rows > 0").drop("mean_discount").collect() == [
        ("c0", 2, 1)
    ]
