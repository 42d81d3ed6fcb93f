"""Scalability tests: the data held per node or task must not grow with table size."""

from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from coverline.analytics.absences import build_team_game_facts
from coverline.analytics.views import Views
from coverline.ingest.odds import apply_odds_updates
from coverline.ingest.stats import ingest_stats
from coverline.operators import merge
from coverline.plans import loads, players, teams
from coverline.scratch import staged
from coverline.session import changed_settings
from coverline.sources.schemas import TEAM_GAME_LOGS, TEAM_ODDS
from tests import building as b
from tests.comparing import collect_sorted_rows


@pytest.fixture
def league(folder):
    """Write one graded game to files below Spark's auto-broadcast threshold."""
    return folder.put(
        league_games=[b.game(1)],
        book_events=[b.event(1)],
        team_odds=[b.odds(1, "Home", spread=-1.5)],
        team_game_logs=[b.make_team_log(1, 1), b.make_team_log(1, 2)],
        player_game_logs=[b.make_player_log(1, 1, 7), b.make_player_log(1, 1, 8)],
    )


@pytest.fixture
def no_cache(spark, monkeypatch):
    def fail_on_cache(*_):
        raise AssertionError(
            "A cached partition grows with all that its task produced."
        )

    for method in ("cache", "persist"):
        monkeypatch.setattr(type(spark.range(0)), method, fail_on_cache)


@pytest.fixture
def landed(folder, no_cache):
    """Write one game's raw responses, with cache() and persist() patched to raise."""
    logs = {
        "team": [b.make_team_log(1, 1, 110), b.make_team_log(1, 2)],
        "player": [b.make_player_log(1, 1, 7), b.make_player_log(1, 2, 8)],
    }
    feeds = enumerate(product(logs, ["base", "advanced"]), 2)
    responses = [
        b.make_log_response(n, f"{entity}_{stat_type}", *logs[entity])
        for n, (entity, stat_type) in feeds
    ]
    return folder.put(
        book_payloads=[
            b.make_snapshot(
                1, [b.make_event_listing(1)], [[b.make_spread_offer(1, -1.5)]]
            )
        ],
        stats_payloads=[
            b.make_scoreboard(1, b.make_scoreboard_game("0001")),
            *responses,
        ],
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_teammate_pair_beat_rate_does_not_broadcast(league, plan_of):
    views = league.run(Views.of)
    for df in (views.graded, views.roster, league.run(players.teammate_pair_beat_rate)):
        assert "Broadcast" not in plan_of(df)


def test_staging_cleans_up_only_its_own_files_on_failure(spark):
    with staged(spark.range(2)) as outer_df:
        with pytest.raises(OSError, match="stopped"), staged(
            spark.range(3)
        ) as inner_df:
            inner_dir = Path(urlparse(inner_df.inputFiles()[0]).path).parent
            assert inner_dir.exists()
            raise OSError("stopped")
        assert not inner_dir.exists()
        assert collect_sorted_rows(outer_df) == [(0,), (1,)]


def test_beat_rate_by_rest_does_not_broadcast(league, plan_of):
    assert "Broadcast" not in plan_of(league.run(teams.beat_rate_by_rest))


def test_incremental_odds_merge_does_not_cache(folder, no_cache):
    warehouse = folder.warehouse()
    for updates in (
        [b.update(0, 0, total=200)],
        [b.update(n, n, spread=n) for n in range(1, 500)],
    ):
        apply_odds_updates(folder.rows("odds_updates", updates), warehouse)
    assert collect_sorted_rows(warehouse.read(TEAM_ODDS)) == [
        (1, "Home", None, None, 499, 200)
    ]


def test_beat_rate_pipeline_does_not_cache(landed):
    report_df = landed.run(loads.feeds_to_beat_rates)
    assert collect_sorted_rows(
        report_df, "player_id", "covers_with", "losses_with"
    ) == [(7, 1, 0), (8, 0, 1)]


def test_ingest_all_feeds_does_not_cache(landed):
    assert collect_sorted_rows(
        landed.run(loads.ingest_all_feeds), "table_name", "inserted"
    ) == [
        ("book_events", 1),
        ("league_games", 1),
        ("player_game_logs", 2),
        ("team_game_logs", 2),
        ("team_odds", 2),
    ]


def test_stats_and_schedule_ingestion_does_not_cache(landed):
    totals_df = landed.run(loads.ingest_stats)
    assert collect_sorted_rows(totals_df, "game_id", "team_pts", "player_pts") == [
        ("0001", 210, 20)
    ]
    assert collect_sorted_rows(landed.run(loads.ingest_schedule), "game_et") == [
        (b.TIP_OFF,)
    ]


def test_flat_stake_returns_does_not_broadcast(league, plan_of):
    assert "Broadcast" not in plan_of(league.run(teams.flat_stake_returns))


def test_build_team_game_facts_does_not_broadcast(league, plan_of):
    views = league.run(Views.of)
    facts_df = build_team_game_facts(views.sides, views.shortfall)
    assert {row.team_id: row.absent_players for row in facts_df.collect()} == {
        1: 0,
        2: None,
    }
    assert "Broadcast" not in plan_of(facts_df)


def test_backfill_does_not_cache(landed):
    day = b.TIP_OFF.date()
    counts_df = landed.run(loads.backfill_game_logs, first_day=day, last_day=day)
    assert collect_sorted_rows(
        counts_df, "game_id", "team_rows_after", "player_rows_after"
    ) == [("0001", 2, 2)]


def test_repair_does_not_cache(landed):
    report_df = landed.run(loads.repair_missing_logs)
    assert collect_sorted_rows(report_df, "game_id", "status") == [("0001", "repaired")]


def build_team_box_score_responses(folder, batch_number, team_log):
    """Build the base and advanced responses for one team's box score."""
    feeds = enumerate(["team_base", "team_advanced"], 2 * batch_number)
    return folder.rows(
        "stats_payloads", [b.make_log_response(n, feed, team_log) for n, feed in feeds]
    )


def test_incremental_batch_stages_only_one_typed_copy_of_log_rows(folder, monkeypatch):
    raw_counts = []
    typed_counts = []
    warehouse = folder.warehouse()

    def count_and_stage(df):
        if "row_set" in df.columns:
            raw_counts.append(df.filter("row_set IS NOT NULL").count())
        if "poss" in df.columns:
            typed_counts.append(df.count())
        return staged(df)

    ingest_stats(
        build_team_box_score_responses(folder, 1, b.make_team_log(1, 1, 90)), warehouse
    )
    for module in ("ingest.stats", "sources.warehouse"):
        monkeypatch.setattr(f"coverline.{module}.staged", count_and_stage)
    ingest_stats(
        build_team_box_score_responses(folder, 2, b.make_team_log(1, 1, 91)), warehouse
    )
    assert collect_sorted_rows(warehouse.read(TEAM_GAME_LOGS), "pts") == [(91,)]
    assert (sum(raw_counts), sum(typed_counts)) == (0, 2)


def test_first_batch_is_not_merged_with_full_history(folder, monkeypatch):
    merged_counts, original_fold = {}, merge.fold

    def count_and_fold(state, spec):
        merged_counts[spec.name] = state.count()
        return original_fold(state, spec)

    warehouse = folder.put(
        team_game_logs=[b.make_team_log(n, 1) for n in range(50)]
    ).warehouse()
    monkeypatch.setattr(merge, "fold", count_and_fold)
    ingest_stats(
        build_team_box_score_responses(folder, 1, b.make_team_log(40, 1, 110)),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(TEAM_GAME_LOGS), "pts") == [
        (100,)
    ] * 49 + [(110,)]
    assert merged_counts[TEAM_GAME_LOGS.name] == 2


@pytest.mark.parametrize(("stored", "tasks"), [(160, 16), (320, 32)])
def test_write_and_diff_partition_counts_scale_with_table_size(
    folder, plan_of, stored, tasks
):
    warehouse = folder.put(
        team_game_logs=[b.make_team_log(n, 1) for n in range(stored)]
    ).warehouse()
    before_df = warehouse.read(TEAM_GAME_LOGS)
    with changed_settings(folder.spark, {"spark.coverline.rowsPerTask": "10"}):
        warehouse.upsert(
            TEAM_GAME_LOGS, folder.rows("team_game_logs", [b.make_team_log(7, 1, 110)])
        )
        after_df = warehouse.read(TEAM_GAME_LOGS)
        summary_df = merge.summarise_changes(before_df, after_df, TEAM_GAME_LOGS)
    assert len(after_df.inputFiles()) == tasks
    assert plan_of(summary_df).count(f", {2 * tasks}), REPARTITION_BY_NUM") == 2
    assert collect_sorted_rows(summary_df) == [
        ("team_game_logs", stored, 0, 1, stored - 1, stored)
    ]
