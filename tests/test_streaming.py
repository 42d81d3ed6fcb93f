"""Tests for streaming jobs across restarts, with late data, duplicates and replayed batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from coverline.plans.common import stats_overview
from coverline.sources import schemas
from coverline.sources.warehouse import Warehouse
from coverline.streaming import games, health, ingest, lines
from coverline.streaming.sources import read_folder_stream
from tests import building as b
from tests.comparing import collect_sorted_rows


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after upserting a given table, before the stream commits the batch."""

    def __init__(self, folder, crash_after):
        super().__init__(folder.spark, str(folder.root / "warehouse"), folder.path)
        self.crash_after = crash_after

    def upsert(self, spec, rows):
        super().upsert(spec, rows)
        if spec.name == self.crash_after:
            raise OSError("simulated crash")


class CountingWarehouse(Warehouse):
    """Warehouse that stores tables in small files and counts the files scanned."""

    def __init__(self, folder):
        super().__init__(
            folder.spark, str(folder.root / "warehouse"), folder.path, file_rows=40
        )
        self.files_read = 0

    def _scan(self, spec, files):
        self.files_read += len(files)
        return super()._scan(spec, files)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to a table's landing folder and streams that folder."""

    def add_file(table, *rows):
        landing_dir = tmp_path / "landing" / table
        b.write_rows(landing_dir / ".draft", table, list(rows))
        (landing_dir / ".draft").rename(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet"
        )
        return read_folder_stream(spark, str(landing_dir), b.SPECS[table])

    return add_file


@pytest.fixture
def run(folder):
    """Return a function that runs a job on all available input, optionally crashing it first."""

    def run_to_completion(job, *streams, crash_after=None):
        if crash_after:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(*streams, CrashingWarehouse(folder, crash_after)).awaitTermination()
        job(*streams, folder.warehouse()).awaitTermination()
        return folder.warehouse()

    return run_to_completion


def test_late_update_fills_missing_values_without_overwriting(land, run):
    run(
        ingest.stream_odds_updates,
        land("odds_updates", b.update(1, 5, spread=-3, total=b.NAN)),
    )
    late_stream = land("odds_updates", b.update(2, 1, spread=-9, total=210))
    warehouse = run(ingest.stream_odds_updates, late_stream, crash_after="team_odds")
    assert collect_sorted_rows(warehouse.read(schemas.TEAM_ODDS)) == [
        (1, "Home", None, None, -3, 210)
    ]


def test_late_snapshot_does_not_overwrite_newer_values(land, run):
    for payload_id, hours, home_team in ((1, 5, 1), (2, 1, 3)):
        offer_groups = [[b.make_spread_offer(1, hours, home_team)]]
        snapshot = b.make_snapshot(
            payload_id, [b.make_event_listing(1, home_team)], offer_groups, hours
        )
        warehouse = run(ingest.stream_snapshots, land("book_payloads", snapshot))
    assert collect_sorted_rows(warehouse.read(schemas.TEAM_ODDS), "spread_line") == [
        (-5,),
        (5,),
    ]
    assert collect_sorted_rows(
        warehouse.read(schemas.BOOK_EVENTS), "home_team_slug"
    ) == [("T01",)]


def test_base_and_advanced_logs_join_across_batches_and_update_independently(land, run):
    def ingest_response(payload_id, feed, crash_after=None, **stats):
        stream = land(
            "stats_payloads",
            b.make_log_response(payload_id, feed, b.make_team_log(1, 1, **stats)),
        )
        warehouse = run(ingest.stream_league_responses, stream, crash_after=crash_after)
        return collect_sorted_rows(stats_overview(warehouse), "team_pts", "team_poss")

    assert ingest_response(2, "team_advanced", poss=90) == []
    assert ingest_response(
        1, "team_base", crash_after="team_game_logs_halves", pts=101
    ) == [(101, 90)]
    assert ingest_response(3, "team_advanced", poss=91) == [(101, 91)]


@pytest.mark.parametrize("hours_apart", [0.5, 50])
def test_late_quotes_insert_update_and_retract_alerts(land, run, hours_apart):
    def make_quote(update_id, time_step, spread):
        return b.update(update_id, time_step * hours_apart, spread=spread)

    def process_updates(*updates, crash_after=None):
        stream = land("odds_updates", *updates)
        warehouse = run(lines.stream_move_alerts, stream, crash_after=crash_after)
        return collect_sorted_rows(
            lines.read_active_alerts(warehouse), "update_id", "old_line", "new_line"
        )

    assert process_updates(make_quote(1, 1, 0), make_quote(2, 9, 3)) == [(2, 0, 3)]
    assert process_updates(make_quote(3, 3, -2), crash_after="home_spread_quotes") == [
        (2, -2, 3),
        (3, 0, -2),
    ]
    assert process_updates(make_quote(4, 5, 2), make_quote(2, 9, 3)) == [
        (3, 0, -2),
        (4, -2, 2),
    ]
    assert process_updates(make_quote(5, 10, 5), crash_after="line_move_alerts")[
        -1
    ] == (5, 3, 5)


def test_hourly_bars_deduplicate_quotes_across_batches(land, run):
    first_quote = b.update(1, 0.25, spread=-3)
    run(
        lines.stream_hourly_bars,
        land("odds_updates", first_quote, b.update(2, 500, spread=1)),
    )
    stream_with_duplicate = land("odds_updates", first_quote, b.update(3, 0, spread=-4))
    warehouse = run(
        lines.stream_hourly_bars,
        stream_with_duplicate,
        crash_after=lines.HOURLY_BARS.name,
    )
    assert collect_sorted_rows(warehouse.read(lines.HOURLY_BARS)) == [
        (1, b.fetch_time(-0.5), 2, -4, -3, -4, -3),
        (1, b.fetch_time(499.5), 1, 1, 1, 1, 1),
    ]


def test_feed_health_counts_deliveries_and_distinct_payloads(land, run):
    valid_payload = b.make_scoreboard(1, b.make_scoreboard_game("01"))
    run(health.stream_feed_health, land("stats_payloads", valid_payload))
    stream_with_duplicate = land(
        "stats_payloads", valid_payload, b.make_payload(2, "", "scoreboard")
    )
    warehouse = run(
        health.stream_feed_health,
        stream_with_duplicate,
        crash_after=health.FEED_HEALTH.name,
    )
    daily_metrics = collect_sorted_rows(warehouse.read(health.FEED_HEALTH))
    assert daily_metrics == [("scoreboard", date(2023, 1, 4), 3, 2, 1, b.fetch_time(1))]


def test_links_appear_once_regardless_of_arrival_order(land, run):
    events_stream = land("book_events", b.event(1))
    run(games.stream_links, events_stream, land("league_games", b.game(2, day=900)))
    events_stream = land("book_events", b.event(2, day=900), b.event(3))
    warehouse = run(games.stream_links, events_stream, land("league_games", b.game(1)))
    links = collect_sorted_rows(
        games.read_streamed_links(warehouse), "event_id", "game_id"
    )
    assert links == [(1, "0001"), (2, "0002"), (3, "0001")]


def test_game_is_graded_once_when_second_score_arrives(folder, land, run):
    folder.put(league_games=[b.game(1)], book_events=[b.event(1)])
    folder.put(team_odds=[b.odds(1, "Home", -3)])
    warehouse = run(
        games.stream_beat_rates, land("team_game_logs", b.make_team_log(1, 1, 104))
    )
    assert warehouse.read(games.BEAT_RATES).isEmpty()
    second_score_stream = land("team_game_logs", b.make_team_log(1, 2, 100))
    run(games.stream_beat_rates, second_score_stream, crash_after=games.BEAT_RATES.name)
    assert collect_sorted_rows(warehouse.read(games.BEAT_RATES)) == [
        ("2022-23", 1, 1, 1, 0, 0, 1.0)
    ]


@pytest.mark.parametrize("job", [lines.stream_hourly_bars, lines.stream_move_alerts])
def test_single_late_quote_scans_few_history_files(folder, land, job):
    history = [b.update(n, 5 * n, event_id=n // 10, spread=n % 3) for n in range(1200)]
    job(land("odds_updates", *history), CountingWarehouse(folder)).awaitTermination()
    warehouse = CountingWarehouse(folder)
    job(
        land("odds_updates", b.update(5000, 51, spread=9)), warehouse
    ).awaitTermination()
    assert 0 < warehouse.files_read <= 8


def test_single_score_scans_few_history_files(folder, land):
    matchups = {n: (2 * (n % 50), 2 * (n % 50) + 1) for n in range(600)}
    folder.put(
        league_games=[b.game(n, *pair, day=n // 50) for n, pair in matchups.items()],
        book_events=[b.event(n, *pair, day=n // 50) for n, pair in matchups.items()],
        team_odds=[b.odds(n, side, 1) for n in matchups for side in ("Home", "Away")],
    )
    late_log, *initial_logs = (
        b.make_team_log(n, team) for n, pair in matchups.items() for team in pair
    )
    warehouse = CountingWarehouse(folder)
    query = games.stream_beat_rates(
        land("team_game_logs", *initial_logs), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        warehouse.files_read = 0
        land("team_game_logs", late_log)
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < warehouse.files_read <= 8
    assert (
        collect_sorted_rows(warehouse.read(games.BEAT_RATES), "covers") == [(12,)] * 100
    )
