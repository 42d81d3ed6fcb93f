"""Queries that parse landed responses without touching the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.analytics.schedule import build_start_time_history
from coverline.analytics.views import Views
from coverline.feeds import box_scores, league, monitoring, slugs, sportsbook
from coverline.ingest.stats import validate_games
from coverline.operators.constraints import get_valid_rows
from coverline.scratch import new_scratch_path
from coverline.sources import landing
from coverline.sources.bodies import deduplicate_responses


def listed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event in each snapshot with its state, to show why an event was not loaded."""
    return sportsbook.extract_events(
        deduplicate_responses(_load_snapshots(spark, data_dir))
    )


def sportsbook_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's upcoming games, with start time, slugs and team names."""
    return sportsbook.extract_upcoming_events(
        deduplicate_responses(_load_snapshots(spark, data_dir))
    )


def translated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's upcoming games mapped to league slugs, to test the slug lookup."""
    events = sportsbook_events(spark, data_dir)
    slug_fixes = Views.of(spark, data_dir).slug_fixes
    return slugs.translate_slugs(events, slug_fixes, sportsbook.DEFAULT_LEAGUE)


def count_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and offer groups in each snapshot."""
    return deduplicate_responses(
        sportsbook.offer_counts(_load_snapshots(spark, data_dir))
    )


def odds_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outcome of each snapshot's spread, moneyline and total markets."""
    outcomes = sportsbook.extract_outcomes(
        deduplicate_responses(_load_snapshots(spark, data_dir))
    )
    return outcomes.drop("fetched_at", "away_team_name", "home_team_name")


def odds_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both prices, the spread and the total per snapshot, upcoming game and side."""
    return sportsbook.extract_side_odds(_load_snapshots(spark, data_dir))


def integer_moneylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's moneylines as integers, pivoted to one row per game."""
    return sportsbook.pivot_moneylines(odds_wide(spark, data_dir))


def suspect_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcomes that would be assigned to the wrong side or have their price dropped."""
    return sportsbook.find_suspect_outcomes(_load_snapshots(spark, data_dir))


def scoreboard_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoreboard's games, with both teams' ids, slugs and names."""
    return league.extract_scoreboard_games(
        deduplicate_responses(_load_responses(spark, data_dir, league.SCOREBOARD))
    )


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every announced start time for each game, to track postponements."""
    scoreboards = _load_responses(spark, data_dir, league.SCOREBOARD)
    return build_start_time_history(get_valid_rows(validate_games(scoreboards)))


def decode_result_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of the four log feeds into named, typed columns."""
    rows = league.extract_log_rows(
        deduplicate_responses(_load_log_responses(spark, data_dir))
    )
    return rows.filter("NOT ragged").drop("ragged", "cells")


def team_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest team box scores, with possessions."""
    return _load_box_scores(spark, data_dir, box_scores.TEAMS)


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest player box scores, with possessions."""
    return _load_box_scores(spark, data_dir, box_scores.PLAYERS)


def unpaired_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find box scores that cannot load until the matching row of the paired feed is fetched."""
    return box_scores.find_unpaired_rows(
        deduplicate_responses(_load_log_responses(spark, data_dir))
    )


def camel_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header received from the log feeds, to detect schema drift."""
    return league.build_header_catalogue(
        deduplicate_responses(_load_log_responses(spark, data_dir))
    )


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and season covered by each league request."""
    return league.get_request_windows(Views.of(spark, data_dir).stats_payloads)


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all responses partitioned by feed and day, and compute daily volume from the files."""
    views = Views.of(spark, data_dir)
    archive_dir = new_scratch_path(spark, "landing")
    snapshots = views.book_payloads.withColumn("feed", F.lit(sportsbook.FEED))
    payloads = snapshots.unionByName(views.stats_payloads, allowMissingColumns=True)
    landing.archive_payloads(payloads, archive_dir)
    return monitoring.compute_daily_volume(landing.read_archive(spark, archive_dir))


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return sportsbook.parse_snapshots(Views.of(spark, data_dir).book_payloads)


def _load_responses(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return league.parse_responses(
        league.filter_by_feeds(Views.of(spark, data_dir).stats_payloads, *feeds)
    )


def _load_log_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_responses(spark, data_dir, *league.LOG_FEED_NAMES)


def _load_box_scores(
    spark: SparkSession, data_dir: str, kind: box_scores.BoxScoreKind
) -> DataFrame:
    scores = box_scores.get_latest_box_scores(
        _load_log_responses(spark, data_dir), kind
    )
    return scores.selectExpr(*kind.table.columns)
