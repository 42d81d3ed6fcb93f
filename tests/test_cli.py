"""End-to-end CLI tests, from an empty warehouse to a published report."""

from datetime import datetime

import pytest

from coverline.cli import main
from coverline.ingest.quarantine import get_quarantine_spec
from coverline.ingest.runs import BEAT_RATE_REPORT
from coverline.sources import schemas
from coverline.sources.landing import write_response_files
from coverline.sources.warehouse import Warehouse
from tests import building as b
from tests.comparing import collect_sorted_rows


def test_daily_workflow_end_to_end(spark, folder, tmp_path, capsys):
    team_logs = [b.make_team_log(1, 1, 110), b.make_team_log(1, 2, 100)]
    player_logs = [b.make_player_log(1, 1, 10)]
    listing = b.make_event_listing(7, teamShortName2="ONE")
    folder.put(
        book_payloads=[b.make_snapshot(1, [listing], [[b.make_spread_offer(7, -4)]])],
        stats_payloads=[
            b.make_scoreboard(1, b.make_scoreboard_game("0001")),
            b.make_log_response(2, "team_base", *team_logs),
            b.make_log_response(3, "team_advanced", *team_logs),
            b.make_log_response(4, "player_base", *player_logs),
            b.make_log_response(5, "player_advanced", *player_logs),
        ],
    )
    root, landing_dir, grades_dir, mirror_dir = (
        str(tmp_path / n) for n in ("root", "in", "grades", "mirror")
    )
    b.write_rows(
        tmp_path / "in" / "0.parquet", "odds_updates", [b.update(1, 9, 7, spread=-11)]
    )

    main(["seed-slugs", "--warehouse", root, "--fix", "CUP", "ONE", "T01"])
    main(
        ["beat-rates", "--landed", folder.path, "--warehouse", root, "--league", "CUP"]
    )
    report_df = Warehouse(spark, root).published(BEAT_RATE_REPORT)
    assert collect_sorted_rows(report_df, "player_id", "rate_with", "rate_without") == [
        (10, 1.0, None)
    ]

    main(["stream", "updates", "--folder", landing_dir, "--warehouse", root])
    main(["query", "grade_spreads", "--data", root, "--output", grades_dir])
    assert collect_sorted_rows(spark.read.parquet(grades_dir), "team_id", "grade") == [
        (1, "loss"),
        (2, "loss"),
    ]

    main(["copy", "book_events", "--warehouse", root, "--target", mirror_dir])
    assert Warehouse(spark, mirror_dir).read(schemas.BOOK_EVENTS).count() == 1
    main(["compact", "--warehouse", root])
    (superseded_path,) = capsys.readouterr().out.split()
    assert collect_sorted_rows(spark.read.parquet(superseded_path), "spread_line") == [
        (-4,),
        (4,),
    ]


@pytest.mark.parametrize("how", [[], ["--stream", "raw", "--files-per-batch", "2"]])
def test_raw_files_are_ingested_with_the_given_settings(spark, folder, tmp_path, how):
    full_game_offers, half_offers = (
        [[b.make_spread_offer(7, line)]] for line in (-4, -2)
    )
    categories = [b.category(full_game_offers), b.category(half_offers, "Half", 9)]
    events = [b.make_event_listing(7, startDate="2023-07-05T04:30:00Z")]
    snapshot = b.make_payload(
        1, {"eventGroup": {"events": events, "offerCategories": categories}}
    )
    payloads = [
        snapshot,
        b.make_scoreboard(1, b.make_scoreboard_game("0001")),
        b.make_payload(2, "", "team_base"),
    ]
    raw_dir = str(tmp_path / "raw")
    root = str(tmp_path / "root")
    write_response_files(folder.rows("stats_payloads", payloads), raw_dir)

    settings = [
        "--category",
        "Half",
        "--subcategory",
        "9",
        "--zone",
        "America/New_York",
    ]
    main(["ingest-files", "--folder", raw_dir, "--warehouse", root, *settings, *how])
    read_table = Warehouse(spark, root).read
    assert collect_sorted_rows(read_table(schemas.TEAM_ODDS), "spread_line") == [
        (-2,),
        (2,),
    ]
    assert collect_sorted_rows(read_table(schemas.BOOK_EVENTS), "start_date") == [
        (datetime(2023, 7, 5, 0, 30),)
    ]
    assert collect_sorted_rows(read_table(schemas.LEAGUE_GAMES), "game_id") == [
        ("0001",)
    ]
    assert collect_sorted_rows(
        read_table(get_quarantine_spec(schemas.STATS_PAYLOADS)), "reason"
    ) == [("no_body",)]


def test_query_accepts_only_supported_parameters(spark, folder, capsys):
    folder.put(
        book_events=[b.event(77)],
        league_games=[b.game(1), b.game(2, day=40)],
        player_game_logs=[b.make_player_log(1, 1, 555), b.make_player_log(2, 1, 666)],
    )
    main(["query", "team_event_crosswalk", "--data", folder.path, "--team", "T02"])
    date_args = ["--first-day", "2023-02-01", "--last-day", "2023-02-28"]
    main(["query", "filter_date_window", "--data", folder.path, *date_args])
    output = capsys.readouterr().out
    assert "|77" in output and "|666" in output and "|555" not in output
    with pytest.raises(SystemExit, match="does not take --team"):
        main(["query", "grade_spreads", "--data", folder.path, "--team", "T02"])


def test_initial_tables_persist_across_runs(spark, folder, tmp_path):
    folder.put(
        book_payloads=[
            b.make_snapshot(1, [b.make_event_listing(7, teamShortName2="ONE")], [[]])
        ],
        slug_fixes=[{"league_slug": "HOOP", "book_slug": "ONE", "team_slug": "T01"}],
    )
    path_args = ["--landed", folder.path, "--warehouse", str(tmp_path / "root")]
    main(["ingest", "updates", *path_args, "--initial", folder.path])
    main(["ingest", "odds", *path_args])
    events_df = Warehouse(spark, path_args[-1]).read(schemas.BOOK_EVENTS)
    assert collect_sorted_rows(events_df, "home_team_slug") == [("T01",)]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "How often each team beat the spread" in capsys.readouterr().out
