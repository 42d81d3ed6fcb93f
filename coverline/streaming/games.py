"""Streaming jobs for event-to-game links and team records against the spread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverline.analytics import spreads
from coverline.analytics.matching import MATCH_KEY, add_event_dates
from coverline.analytics.schedule import TEAM_GAME_KEY, add_game_dates
from coverline.analytics.views import Views
from coverline.functions.betting import grade_cover_margin
from coverline.functions.columns import finite
from coverline.operators.spec import TableSpec
from coverline.scratch import cached
from coverline.sources.schemas import TEAM_GAME_LOGS
from coverline.sources.warehouse import Warehouse
from coverline.streaming.runner import for_each_batch, start

_LINKS = TableSpec(
    "event_links",
    {"event_id": "bigint", "game_id": "string", "game_date": "date"},
    key=("event_id", "game_id"),
)

_SCORES = TableSpec(
    "final_scores",
    {"game_id": "string", "team_id": "bigint", "pts": "int"},
    key=("game_id", "team_id"),
)

_SPREADS = TableSpec(
    "game_spreads",
    {
        "game_id": "string",
        **dict.fromkeys(("team_id", "opponent_id"), "bigint"),
        "season": "string",
        "spread_line": "double",
    },
    key=("game_id", "team_id"),
)

# The leading key column combines season and team, so lookups can prune files on both.
_GRADES = TableSpec(
    "spread_grades",
    {
        **dict.fromkeys(("team_season", "game_id", "season", "grade"), "string"),
        "team_id": "bigint",
    },
    key=("team_season", "game_id"),
)

BEAT_RATES = TableSpec(
    "team_beat_rates",
    {
        "season": "string",
        **dict.fromkeys(("team_id", "games", "covers", "pushes", "losses"), "bigint"),
        "beat_rate": "double",
    },
    key=("season", "team_id"),
)


def stream_links(
    events: DataFrame,
    games: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    shares: int = 8,
) -> StreamingQuery:
    """Join the event and game streams, appending each pair exactly once when both sides arrive.

    The join key (date and home team) is salted into ``shares`` buckets, and each game is replicated
    to every bucket, so a game with many listings does not skew one state partition. ``shares`` must
    stay the same across restarts.
    """
    salt = F.pmod(F.hash("event_id"), F.lit(shares)).alias("share")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    salted_events_df = add_event_dates(events).select("event_id", *MATCH_KEY, salt)
    salted_games_df = add_game_dates(games).select("game_id", *MATCH_KEY, all_salts)
    links_df = salted_events_df.join(salted_games_df, [*MATCH_KEY, "share"]).select(
        *_LINKS.columns
    )
    writer = links_df.writeStream.format("parquet").option(
        "path", warehouse.path(_LINKS.name)
    )
    return start(writer, warehouse, _LINKS.name, every)


def read_streamed_links(warehouse: Warehouse) -> DataFrame:
    """Read the event-to-game links committed by ``stream_links``."""
    return warehouse.spark.read.schema(_LINKS.ddl).parquet(warehouse.path(_LINKS.name))


def stream_beat_rates(
    team_logs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update each team's season record against the spread as individual team logs arrive.

    Games are graded against a snapshot of the schedule, events and odds taken when the stream
    starts. These are joined once, and each micro-batch looks up only its own games and teams.
    """
    views = Views(warehouse)
    empty_logs_df = warehouse.read(TEAM_GAME_LOGS, missing_ok=True).limit(0)
    sides_df = spreads.build_priced_sides(
        views.games, views.events, views.odds, empty_logs_df
    )
    warehouse.upsert(_SPREADS, sides_df)
    writer = for_each_batch(
        team_logs, lambda batch_df: _update_beat_rates(batch_df, warehouse)
    )
    return start(writer, warehouse, BEAT_RATES.name, every)


def _update_beat_rates(new_logs_df: DataFrame, warehouse: Warehouse) -> None:
    """Grade the games that now have both scores, then recompute their teams' records.

    Recomputing from per-game grades, instead of incrementing counters, makes this idempotent.
    """
    warehouse.upsert(_SCORES, new_logs_df)
    game_ids_df = new_logs_df.select("game_id")
    scores_df = warehouse.lookup(_SCORES, game_ids_df).select(*_SCORES.columns)
    cover_margin = F.expr("bigint(pts) - opponent_pts") + finite("spread_line")
    sides_df = (
        warehouse.lookup(_SPREADS, game_ids_df)
        .join(scores_df, TEAM_GAME_KEY)
        .join(
            scores_df.toDF("game_id", "opponent_id", "opponent_pts"),
            ["game_id", "opponent_id"],
        )
        .withColumn("team_season", F.concat_ws(" ", "season", "team_id"))
        .withColumn("grade", grade_cover_margin(cover_margin))
    )
    with cached(
        sides_df.filter("grade IS NOT NULL").select(*_GRADES.columns)
    ) as graded_df:
        warehouse.upsert(_GRADES, graded_df)
        season_grades_df = warehouse.lookup(_GRADES, graded_df.select("team_season"))
        warehouse.upsert(BEAT_RATES, spreads.compute_team_beat_rate(season_grades_df))
