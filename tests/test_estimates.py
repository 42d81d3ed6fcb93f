"""Test that sketches and confidence intervals match exact results within their error bounds."""

from fractions import Fraction
from itertools import accumulate
from math import comb

import pandas as pd
import pytest

from coverline.analytics.sketches import estimate_distinct_quoted_events
from coverline.analytics.spreads import compute_beat_rate_intervals
from coverline.plans import markets, teams
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def updates(large):
    updates_pdf = pd.read_parquet(f"{large}/odds_updates.parquet").dropna(
        subset="event_id"
    )
    return updates_pdf.assign(month=updates_pdf.fetched_at.dt.strftime("%Y-%m"))


def test_approx_distinct_event_counts_are_within_tolerance(spark, large, updates):
    estimates = markets.approx_quoted_events(spark, large).collect()
    updates_by_month = dict(iter(updates.groupby("month"))) | {"ALL": updates}
    assert sorted(row.fetch_month for row in estimates) == sorted(updates_by_month)
    for month, deliveries, estimate in estimates:
        assert deliveries == len(updates_by_month[month])
        assert estimate == pytest.approx(
            updates_by_month[month].event_id.nunique(), rel=0.05, abs=2
        )


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    updates_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS event_id",
        "TIMESTAMP_NTZ '2023-01-01' + INTERVAL 1 DAY * (id % 59) AS fetched_at",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimate_distinct_quoted_events(df), "fetch_month", "events_estimate"
        )
        for df in (updates_df, updates_df.union(updates_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[-1] == ("ALL", pytest.approx(200_000, rel=0.05))


def test_approx_most_quoted_events_are_within_tolerance(spark, large, updates):
    heavy_hitters = markets.approx_most_quoted_events(spark, large).collect()
    shares = updates.groupby("month").event_id.value_counts(normalize=True)
    reported_keys = {(row.fetch_month, row.event_id) for row in heavy_hitters}
    assert (
        set(shares[shares >= 0.01].index)
        <= reported_keys
        <= set(shares[shares >= 0.005].index)
    )
    monthly_counts = updates.month.value_counts()
    for month, event_id, month_rows, estimate in heavy_hitters:
        assert month_rows == monthly_counts[month]
        assert estimate / month_rows == pytest.approx(
            shares[month, event_id], abs=0.005
        )


def test_approx_line_error_quantiles_are_within_rank_tolerance(spark, large):
    home_pdf = teams.grade_spreads(spark, large).where("team_type = 'Home'").toPandas()
    quantiles = teams.approx_line_error_quantiles(spark, large).collect()
    assert len(quantiles) == 5 * (home_pdf.season.nunique() + 1)
    for season, pct, game_count, estimate in quantiles:
        margins = (
            home_pdf.cover_margin
            if season == "ALL"
            else home_pdf.cover_margin[home_pdf.season == season]
        )
        assert game_count == len(margins)
        assert estimate in margins.to_numpy()
        assert 100 * (margins < estimate).mean() <= pct + 1
        assert 100 * (margins <= estimate).mean() >= pct - 1


def test_intervals_match_exact_bootstrap_percentiles(spark):
    def compute_bootstrap_percentile(covers, losses, quantile):
        n = covers + losses
        resample_counts = (
            comb(n, k) * covers**k * losses ** (n - k) for k in range(n + 1)
        )
        return (
            sum(
                Fraction(total, n**n) < quantile
                for total in accumulate(resample_counts)
            )
            / n
        )

    records = dict(enumerate([(0, 4), (1, 0), (1, 1), (3, 7), (41, 41), (1500, 900)]))
    rate_rows = [
        ("s", team, covers, losses, covers / (covers + losses))
        for team, (covers, losses) in records.items()
    ]
    schema = "season string, team_id long, covers long, losses long, beat_rate double"
    rates_df = make_df(spark, schema, [*rate_rows, ("s", 9, 0, 0, None)])
    expected = [
        (
            team,
            compute_bootstrap_percentile(*r, 0.05),
            compute_bootstrap_percentile(*r, 0.95),
        )
        for team, r in records.items()
    ]
    assert (
        collect_sorted_rows(
            compute_beat_rate_intervals(rates_df), "team_id", "rate_low", "rate_high"
        )
        == expected
    )
