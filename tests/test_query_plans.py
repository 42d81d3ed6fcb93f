"""Tests for physical plan properties that only matter at data volumes too large to test."""

import re
from types import SimpleNamespace

import pytest

from coverline.plans import audits, feeds, links, markets, players, teams
from coverline.scratch import get_shared_folder
from coverline.session import use_default_settings


@pytest.fixture
def plan_of(spark, medium, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with use_default_settings(spark, settings):
            query(spark, medium).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        audits.game_completeness,
        feeds.odds_wide,
        feeds.player_box_scores,
        feeds.translated_events,
        links.rematch_moved_events,
        links.suggest_slug_fixes,
        links.team_event_crosswalk,
        markets.odds_as_of,
        markets.quote_gaps,
        players.beat_rate_by_availability,
        players.line_move_by_absences,
        players.most_missed_players,
        players.teammate_pair_beat_rate,
        teams.rolling_team_form,
    ],
)
def test_plan_avoids_operators_that_require_small_tables(plan_of, query):
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan_of(query))


@pytest.mark.parametrize(
    "query", [feeds.odds_wide, feeds.sportsbook_events, feeds.player_box_scores]
)
def test_json_body_is_parsed_once(plan_of, query):
    (parse_node,) = (
        node for node in plan_of(query).splitlines() if "from_json(" in node
    )
    assert "Generate" in parse_node


def test_latest_odds_update_scans_input_once(plan_of):
    assert plan_of(markets.latest_odds_update).count("FileScan") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(r"PushedFilters: .*In\(feed", plan_of(feeds.team_box_scores))
    assert re.search(
        r"PushedFilters: .*away_team_slug,VEX", plan_of(links.team_event_crosswalk)
    )
    pruned_schema = (
        "ReadSchema: struct<game_id:string,player_id:bigint,team_id:bigint,mins:double>"
    )
    assert plan_of(players.beat_rate_by_availability).count(pruned_schema) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
