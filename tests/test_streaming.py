"""Tests for streaming tables: late-arriving data, retractions and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from roomtide.queries.sql import build_standalone_sql
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.tables import Sources
from roomtide.streaming.prices import LiveCompetitorLows, LiveMarket, LiveOwnPrices
from roomtide.streaming.reservations import LiveDemand, LiveReservations
from tests.builders import days_before, make_booking, make_rate, write_file
from tests.compare import assert_same_rows, run_sql


def ingest_file(stream, base_dir, rows):
    """Write a new file to the landing directory, resume the stream and return the table's rows."""
    landing_dir = base_dir / "landing"
    write_file(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", stream.feed, rows
    )
    return stream.catch_up(str(landing_dir)).collect()


def test_booking_update_retracts_previous_demand(spark, tmp_path):
    stream = LiveDemand(spark, f"{tmp_path}/demand")

    def ingest_update(update_lead_time, **overrides):
        booking = make_booking(
            reservation_id=1, pms_updated_at=days_before(update_lead_time), **overrides
        )
        return [
            (r.lead_time, r.gross_bookings, r.net_bookings)
            for r in ingest_file(stream, tmp_path, [booking])
        ]

    assert ingest_update(5, booked_at=days_before(5)) == [(5, 1, 1)]
    assert ingest_update(4, booked_at=days_before(4), status_code="Canceled") == [
        (4, 1, 0)
    ]
    assert ingest_update(6, booked_at=days_before(6)) == [(4, 1, 0)]
    assert ingest_update(3, booked_at=days_before(4), price=0.0) == []


def test_batch_writes_only_changed_demand_rows(spark, tmp_path):
    stream = LiveDemand(spark, f"{tmp_path}/demand")

    def ingest_batch(update_lead_time, lead_times_by_id):
        bookings = [
            make_booking(
                reservation_id=res_id,
                booked_at=days_before(lead),
                pms_updated_at=days_before(update_lead_time),
            )
            for res_id, lead in lead_times_by_id.items()
        ]
        stored_rows = ingest_file(stream, tmp_path, bookings)
        changed_rows = stream.table.changes(stream.table.last_commit()).collect()
        return [
            sorted(row.lead_time for row in rows)
            for rows in (changed_rows, stored_rows)
        ]

    assert ingest_batch(5, {1: 5, 2: 6}) == [[5, 6], [5, 6]]
    assert ingest_batch(4, {1: 4}) == [[4, 5], [4, 6]]
    assert ingest_batch(3, {1: 4}) == [[], [4, 6]]


def test_late_arriving_rate_updates_only_days_before_next_rate(spark, tmp_path):
    stream = LiveOwnPrices(spark, f"{tmp_path}/prices")
    ingest_file(stream, tmp_path, [make_rate(100.0, 5), make_rate(120.0, 1)])
    rows = ingest_file(stream, tmp_path, [make_rate(110.0, 3)])
    assert {r.lead_time: r.own_price for r in rows} == {
        5: 100,
        4: 100,
        3: 110,
        2: 110,
        1: 120,
        0: 120,
    }


@pytest.mark.parametrize(
    ("statement", "after_commit"),
    [
        ("stream_competitor_daily_low", False),
        ("stream_competitor_daily_low", True),
        ("competitor_market_stats", False),
        ("demand_gross_net_daily", True),
    ],
)
def test_stream_recovers_from_batch_failure_without_data_loss_or_duplicates(
    spark, tmp_path, odd_rows, odd_tables, statement, after_commit
):
    def create_stream():
        stream_dir = f"{tmp_path}/live"
        if statement == "competitor_market_stats":
            return LiveMarket(
                spark, stream_dir, Sources.from_folder(spark, odd_tables)["hotels"]
            )
        return (
            LiveDemand if statement == "demand_gross_net_daily" else LiveCompetitorLows
        )(spark, stream_dir)

    failing_stream = create_stream()
    landing_dir = f"{tmp_path}/landing"
    for part in range(3):
        write_file(
            f"{landing_dir}/{part}.parquet",
            failing_stream.feed,
            odd_rows[failing_stream.feed][part::3],
        )
    original_commit = failing_stream.table.commit

    def fail_on_second_batch(batch_df, batch_id, deleted=None):
        committed = (batch_id != 1 or after_commit) and original_commit(
            batch_df, batch_id, deleted
        )
        if batch_id == 1:
            raise OSError("stop made up for the test")
        return committed

    failing_stream.table.commit = fail_on_second_batch
    with pytest.raises(StreamingQueryException, match="made up"):
        failing_stream.catch_up(landing_dir, files_per_batch=1)
    recovered_df = create_stream().catch_up(landing_dir, files_per_batch=1)
    assert_same_rows(recovered_df, run_sql(build_standalone_sql(statement), odd_tables))


def test_market_stats_are_written_without_shuffle_after_aggregation(
    spark, tmp_path, odd_tables, monkeypatch, capsys
):
    write_parquet = DataFrameWriter.parquet
    sources = Sources.from_folder(spark, odd_tables)
    stream = LiveMarket(spark, str(tmp_path), sources["hotels"])
    plans = []

    def explain_and_write(writer, path, **options):
        if path.startswith(stream.table.path):
            writer._df.explain()
            plans.append(capsys.readouterr().out)
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    stream.replay(sources, batches=1)
    (plan,) = plans
    assert "Exchange" not in plan[: plan.index("partial_collect_list")]
    assert {
        len(list(partition.glob("*.parquet")))
        for partition in tmp_path.glob("table/*/stored_night=*")
    } == {1}


def test_row_versions_with_numeric_values_are_merged_without_sort(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["hotel_id", "stay_date"])
    stay_date = days_before(0).date()
    for prices in [
        {"inn": 1.0, "lodge": 2.0, "camp": 3.0, None: 4.0},
        {"inn": None, "camp": -1.0, None: 5.0},
    ]:
        rows = [(price, hotel_id, stay_date) for hotel_id, price in prices.items()]
        df = spark.createDataFrame(
            rows, "price double, hotel_id string, stay_date date"
        )
        table.commit(df, deleted=df.price.eqNullSafe(-1))
    table.read().explain()
    assert "Sort" not in capsys.readouterr().out
    assert set(table.read().collect()) == {
        (None, "inn", stay_date),
        (2.0, "lodge", stay_date),
        (5.0, None, stay_date),
    }


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, tmp_path, odd_tables
):
    original_conf = spark.conf.getAll
    stream = LiveReservations(spark, str(tmp_path))
    stream.replay(Sources.from_folder(spark, odd_tables), batches=4)
    assert stream.table.last_commit() == 3
    assert spark.conf.getAll == original_conf
