"""Tests for outlier quarantine, stockout episodes and the ordering of restated rows, using synthetic series."""

from shelfcast.analytics.outliers import quarantine_outliers
from shelfcast.analytics.stockouts import find_stockout_episodes
from shelfcast.operators.features import build_full_features
from shelfcast.sources.schemas import HOURLY
from shelfcast.sources.versioned import VersionedTable
from tests.support import INF, NAN, column, hour, make_hourly_df, make_series_records


def test_valid_and_quarantined_rows_are_written_without_duplicates(spark, tmp_path):
    daily_records = [
        make_series_records([amount], start=24 * day)
        for day, amount in enumerate([1.0] * 19 + [90.0, NAN, INF, None])
    ]
    boundary_records = [
        make_series_records([float(day == 0)], store=2, start=24 * day)
        for day in range(4)
    ]
    screened_df = quarantine_outliers(
        make_hourly_df(spark, *daily_records, daily_records[19], *boundary_records),
        str(tmp_path),
        threshold=1.5,
    )
    assert screened_df.filter("verdict = 'outlier'").select(
        "sale_amount", "n_copies"
    ).collect() == [(90, 2)]
    valid_df, quarantined_df = (
        VersionedTable(spark, str(tmp_path / name)).read()
        for name in ("kept", "quarantine")
    )
    assert valid_df.schema == HOURLY and valid_df.count() == 23
    assert column(quarantined_df, "verdict", "dt") == [
        "outlier",
        "missing",
        "missing",
        "missing",
    ]


def test_stockout_episode_ends_at_gap_or_null_status_but_spans_midnight(spark):
    statuses = {22: 0, 23: 0, 24: 0, 25: 1, 26: 0, 28: 0, 29: None, 30: 0}
    records = [
        make_series_records(
            [2.0], start=offset, hours_stock_status=flag, discount=offset % 2.0
        )
        for offset, flag in statuses.items()
    ]
    assert find_stockout_episodes(make_hourly_df(spark, *records, *records)).orderBy(
        "start_dt"
    ).drop("store_id", "product_id").collect() == [
        (hour(22), hour(25), 3, 1, 6, 1),
        *((hour(offset), hour(offset + 1), 1, 0, 2, 0) for offset in (26, 28, 30)),
    ]


def test_restated_rows_are_ordered_by_amount_then_remaining_columns(spark):
    versions = [(None, 1.0), (5.0, None), (5.0, 2.0), (3.0, 3.0)]
    df = make_hourly_df(
        spark,
        *(
            make_series_records([amount], discount=discount, precpt=float(n))
            for n, (amount, discount) in enumerate(versions)
        )
    )
    features_df = build_full_features(df, lags=[1, 2], windows=[]).orderBy("precpt")
    lags = features_df.select("sale_amount_lag_1", "sale_amount_lag_2").collect()
    assert lags == [(5, 5), (5, 3), (3, None), (None, None)]
