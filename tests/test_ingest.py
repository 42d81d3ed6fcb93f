"""Test ingestion jobs across multiple runs against the same warehouse."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverline.analytics.quality import check_table_health
from coverline.analytics.views import Views
from coverline.feeds.box_scores import PLAYERS
from coverline.functions.naming import camel_case_columns
from coverline.ingest import odds, repair, runs, stats, upkeep
from coverline.ingest.quarantine import get_quarantine_spec, get_rejects_spec
from coverline.plans.catalog import sql_definitions
from coverline.plans.common import odds_overview
from coverline.sources import schemas
from coverline.sources.warehouse import Warehouse
from tests import building as b
from tests import unruly
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


def test_incremental_ingestion_matches_full_load_and_is_idempotent(spark, folder):
    unruly.populate_tables(folder, seed=2)
    landed = Views.of(spark, folder.path)
    warehouse = folder.warehouse(file_rows=200)
    for batch_number in range(3):
        in_batch = F.pmod(F.hash("payload_id"), 3) == batch_number
        book_df = landed.book_payloads.filter(in_batch)
        stats_df = landed.stats_payloads.filter(in_batch)
        runs.ingest_all(book_df, stats_df, warehouse)

    tables = {
        "ingest_odds": odds_overview(warehouse),
        "ingest_book_events": warehouse.read(schemas.BOOK_EVENTS),
        "ingest_schedule": warehouse.read(schemas.LEAGUE_GAMES),
        "ingest_team_logs": warehouse.read(schemas.TEAM_GAME_LOGS),
        "ingest_player_logs": warehouse.read(schemas.PLAYER_GAME_LOGS),
    }
    for name, table in tables.items():
        assert_tables_equal(table, run_sql(sql_definitions()[name], folder.path))
    rerun_summary_df = runs.ingest_all(
        landed.book_payloads, landed.stats_payloads, warehouse
    )
    assert collect_sorted_rows(rerun_summary_df, "inserted", "changed") == [(0, 0)] * 5
    duplicate_key_tables_df = check_table_health(warehouse).filter(
        "row_count != key_count"
    )
    assert collect_sorted_rows(duplicate_key_tables_df, "table_name") == [
        ("slug_fixes",)
    ]


def test_ingest_odds_keeps_latest_pre_game_line(folder):
    stored_odds = b.odds(1, "Home", spread=-1, total=200, moneyline=b.NAN)
    warehouse = folder.put(team_odds=[stored_odds]).warehouse()
    snapshots = [
        b.make_snapshot(
            3,
            [b.make_event_listing(1, state="STARTED")],
            [[b.make_spread_offer(1, -20)]],
        ),
        b.make_snapshot(2, [b.make_event_listing(1)], [[b.make_spread_offer(1, -4)]]),
        b.make_snapshot(
            9, [b.make_event_listing(1)], [[b.make_spread_offer(1, -2)]], hours=1
        ),
        b.make_snapshot(4, [b.make_event_listing(2)], []),
    ]
    odds.ingest_odds(folder.rows("book_payloads", snapshots), warehouse)
    assert collect_sorted_rows(warehouse.read(schemas.TEAM_ODDS))[1] == (
        1,
        "Home",
        None,
        -112,
        -4,
        200,
    )
    assert collect_sorted_rows(warehouse.read(schemas.BOOK_EVENTS), "event_id") == [
        (1,)
    ]


def test_invalid_records_are_quarantined_once_with_reasons(folder):
    fixes = [
        {"league_slug": "HOOP", "book_slug": "BOTH", "team_slug": slug}
        for slug in ("T01", "T02")
    ]
    warehouse = folder.put(slug_fixes=fixes).warehouse()
    events = [
        b.make_event_listing(1),
        b.make_event_listing(2, teamShortName2="BOTH", startDate=None),
    ]
    # The second body simulates an HTML error page.
    payloads_df = folder.rows(
        "book_payloads",
        [b.make_snapshot(1, events, [[]]), b.make_payload(2, "<html>\n")],
    )
    for _ in range(2):
        odds.ingest_odds(payloads_df, warehouse)

    quarantined_df = warehouse.read(get_quarantine_spec(schemas.BOOK_PAYLOADS))
    assert collect_sorted_rows(quarantined_df, "reason", "body") == [
        ("bad_json", "<html>\n")
    ]
    rejects_df = warehouse.read(get_rejects_spec(schemas.BOOK_PAYLOADS))
    violations = collect_sorted_rows(
        rejects_df.select("row_pos", F.inline("violations"))
    )
    assert violations == [
        (1, "home_team_slug", "too_long"),
        (1, "start_date", "missing"),
    ]
    assert warehouse.published(odds.AMBIGUOUS_SLUGS).count() == 2
    assert collect_sorted_rows(warehouse.read(schemas.BOOK_EVENTS), "event_id") == [
        (1,)
    ]


def test_replay_applies_newly_added_slug_fix(folder):
    warehouse = folder.warehouse()
    snapshot = b.make_snapshot(1, [b.make_event_listing(1, teamShortName2="ZZZ")], [[]])
    for fixes in ([], [("HOOP", "ZZZ", "T01")]):
        upkeep.seed_slug_lookup(warehouse, fixes)
        odds.ingest_odds(folder.rows("book_payloads", [snapshot]), warehouse)
    assert collect_sorted_rows(
        warehouse.read(schemas.BOOK_EVENTS), "home_team_slug"
    ) == [("T01",)]


def test_invalid_updates_are_written_to_rejects_table(folder):
    warehouse = folder.warehouse()
    updates = [
        b.update(1, 1, None),
        b.update(2, 1, side="Neutral"),
        b.update(3, 1, side="home"),
    ]
    odds.apply_odds_updates(folder.rows("odds_updates", updates * 2), warehouse)
    assert collect_sorted_rows(
        warehouse.read(get_rejects_spec(schemas.ODDS_UPDATES)), "source_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.read(schemas.TEAM_ODDS)) == [
        (1, "home", None, None, None, None)
    ]


def test_player_log_keeps_earliest_team_with_late_arriving_data(folder):
    warehouse = folder.put(
        player_game_logs=[b.make_player_log(1, 5, player=10)]
    ).warehouse()

    def make_response(payload_id, feed, team, pts):
        return b.make_log_response(
            payload_id,
            feed,
            *(b.make_player_log(1, team, p, pts=pts) for p in (10, 11)),
        )

    batches = [
        (
            [
                make_response(5, "player_base", 2, 20),
                make_response(6, "player_advanced", 2, 0),
            ],
            2,
        ),
        ([make_response(1, "player_base", 1, 15)], 2),
        ([make_response(9, "player_advanced", 1, 0)], 1),
    ]
    for payloads, expected_team_id in batches:
        stats.ingest_logs(folder.rows("stats_payloads", payloads), warehouse, [PLAYERS])
        logs = collect_sorted_rows(
            warehouse.read(schemas.PLAYER_GAME_LOGS), "player_id", "team_id", "pts"
        )
        assert logs == [(10, 5, 20), (11, expected_team_id, 20)]


def test_backfill_respects_date_range_and_defaults_to_yesterday(folder):
    games = [b.game(n, day=n) for n in range(3)]
    warehouse = folder.put(
        league_games=games, team_game_logs=[b.make_team_log(2, 1, 50)]
    ).warehouse()
    logs = [b.make_team_log(n, 1) for n in range(4)]
    responses = [
        b.make_log_response(1, "team_base", *logs),
        b.make_log_response(2, "team_advanced", *logs),
    ]

    def run_backfill(**date_kwargs):
        stats.backfill_logs(
            folder.rows("stats_payloads", responses), warehouse, **date_kwargs
        )
        return collect_sorted_rows(
            warehouse.read(schemas.TEAM_GAME_LOGS), "game_id", "pts"
        )

    assert run_backfill(run_date=date(2023, 1, 6)) == [("0001", 100), ("0002", 50)]
    backfilled_rows = run_backfill(
        run_date=date(2023, 2, 1), first_day=date(2023, 1, 6)
    )
    assert backfilled_rows == [("0001", 100), ("0002", 100)]


def test_initial_load_handles_empty_warehouse_and_invalid_feed(spark, folder, tmp_path):
    book_df = folder.rows("book_payloads", [b.make_payload(1, None)])
    stats_df = folder.rows(
        "stats_payloads", [b.make_scoreboard(1, b.make_scoreboard_game("01"))]
    )
    summary_df = runs.ingest_all(
        book_df, stats_df, Warehouse(spark, str(tmp_path / "new"))
    )
    assert collect_sorted_rows(summary_df.filter("rows_after > 0")) == [
        ("league_games", 0, 1, 0, 0, 1)
    ]


def test_seeding_is_idempotent_and_rejects_whole_batch_on_invalid_row(folder):
    warehouse = folder.warehouse()
    for _ in range(2):
        upkeep.seed_slug_lookup(warehouse)
    for invalid_slug in ("TOOLONG", None):
        with pytest.raises(ValueError, match="book_slug"):
            upkeep.seed_slug_lookup(
                warehouse, [("HOOP", "OK", "T01"), ("HOOP", invalid_slug, "T01")]
            )
    assert warehouse.read(schemas.SLUG_FIXES).count() == 4


def test_copy_table_matches_columns_by_name_and_upserts_by_key(folder):
    target = folder.warehouse()
    initial_df = folder.rows("book_events", [b.event(1)])
    upkeep.copy_table(camel_case_columns(initial_df), schemas.BOOK_EVENTS, target)
    for home_name in ("Zed", " Ñew "):
        events_df = folder.rows("book_events", [b.event(1, home_team_name=home_name)])
        reordered_df = events_df.selectExpr(
            *(f"{c} AS {c.upper()}" for c in reversed(events_df.columns))
        )
        upkeep.copy_table(reordered_df, schemas.BOOK_EVENTS, target)
        assert_tables_equal(target.read(schemas.BOOK_EVENTS), events_df)
    with pytest.raises(ValueError, match="start_date"):
        upkeep.copy_table(events_df.drop("start_date"), schemas.BOOK_EVENTS, target)


def test_copied_row_overrides_ingested_row_until_newer_snapshot(folder):
    warehouse = folder.warehouse()

    def ingest_and_get_home_slug(payload_id, home):
        snapshot = b.make_snapshot(payload_id, [b.make_event_listing(1, home)], [[]])
        odds.ingest_odds(folder.rows("book_payloads", [snapshot]), warehouse)
        return warehouse.read(schemas.BOOK_EVENTS).first().home_team_slug

    assert ingest_and_get_home_slug(5, home=1) == "T01"
    source_df = folder.rows("book_events", [b.event(1, home=7)])
    upkeep.copy_table(source_df, schemas.BOOK_EVENTS, warehouse)
    assert ingest_and_get_home_slug(4, home=8) == "T07"
    assert ingest_and_get_home_slug(6, home=9) == "T09"


def test_repair_backfills_incomplete_days_and_reports_remaining_gaps(folder):
    def make_logs(*game_numbers, **overrides):
        team_logs = [
            b.make_team_log(n, t, **overrides) for n in game_numbers for t in (1, 2)
        ]
        return team_logs, [
            b.make_player_log(n, t, t) for n in game_numbers for t in (1, 2)
        ]

    day_by_game = {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 6: 6, 7: 99}
    stored_team_logs, stored_player_logs = make_logs(5, 6, pts=50)
    warehouse = folder.put(
        league_games=[b.game(n, day=day) for n, day in day_by_game.items()],
        team_game_logs=stored_team_logs,
        player_game_logs=stored_player_logs,
    ).warehouse()
    payloads = [
        b.make_log_response(
            1, "team_base", *make_logs(1, 3, 5, 6)[0], b.make_team_log(4, 1, wl="Won")
        ),
        b.make_log_response(2, "team_advanced", *make_logs(1, 5, 6)[0]),
        b.make_log_response(3, "player_base", *make_logs(1)[1]),
        b.make_log_response(4, "player_advanced", *make_logs(1)[1]),
    ]
    payloads_df = folder.rows("stats_payloads", payloads)
    report_df = repair.repair_logs(payloads_df, warehouse, run_date=date(2023, 2, 1))
    assert collect_sorted_rows(report_df.drop("game_date")) == [
        ("0001", 2, 2, "repaired"),
        ("0002", 0, 0, "not_landed"),
        ("0003", 0, 0, "unpaired"),
        ("0004", 0, 0, "unusable"),
    ]
    scores_df = warehouse.read(schemas.TEAM_GAME_LOGS).filter("team_id = 1")
    assert collect_sorted_rows(scores_df, "game_id", "pts") == [
        ("0001", 100),
        ("0005", 100),
        ("0006", 50),
    ]
    expected_days = [(date(2023, 1, day), "2022-23", 1) for day in (6, 7, 8)]
    assert (
        collect_sorted_rows(warehouse.published(repair.DAYS_TO_REQUEST))
        == expected_days
    )


def test_table_health_check_raises_on_column_type_mismatch(folder):
    warehouse = folder.warehouse()
    events_df = folder.rows("book_events", [b.event(1)])
    warehouse.publish(
        "book_events", events_df.withColumn("event_id", F.col("event_id").cast("int"))
    )
    with pytest.raises(ValueError, match="event_id is int, expected bigint"):
        check_table_health(warehouse)
