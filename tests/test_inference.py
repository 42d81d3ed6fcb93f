"""Test absence cause inference and fuzzy matching against synthetic ground truth."""

import random

import pandas as pd

from coverline.plans import fits
from tests import building as b


def test_inference_recovers_simulated_absence_causes(folder):
    rng, logs, true_causes = random.Random(0), [], {}
    for player in range(60):
        is_regular, injured_until = player % 2 == 0, 0
        for game_number in range(100):
            if game_number > injured_until and rng.random() < 0.02:
                injured_until = game_number + rng.randint(3, 12)
                true_causes[player, game_number] = "injury"
            elif game_number > injured_until and rng.random() < (
                0.03 if is_regular else 0.3
            ):
                true_causes[player, game_number] = "rest" if is_regular else "benching"
            elif game_number >= injured_until:
                logs.append(
                    b.make_player_log(game_number, 1, player, 32 if is_regular else 6)
                )
    # Player 100 never returns, 101 is traded, and 102 has one log attributed to the opponent.
    logs.append(b.make_player_log(0, 1, 100))
    logs += [
        b.make_player_log(n, team, 101) for n, team in ((0, 1), (1, 1), (3, 2), (4, 2))
    ]
    logs += [b.make_player_log(n, team, 102) for n, team in ((0, 1), (1, 1), (9, 2))]
    folder.put(
        league_games=[b.game(n, day=n) for n in range(100)],
        player_game_logs=logs,
        book_events=[b.event(1, day=2)],
        team_odds=[b.odds(1, "Home", -1)],
        team_game_logs=[b.make_team_log(2, 1), b.make_team_log(2, 2)],
    )

    spells = folder.run(fits.absence_cause_inference).collect()
    inferred_causes = {
        (spell.player_id, int(spell.first_game_id)): spell.cause for spell in spells
    }
    assert [key for key in inferred_causes if inferred_causes[key] == "release"] == [
        (101, 2)
    ]
    assert inferred_causes[100, 1] == inferred_causes[102, 2] == "injury"
    for cause in ("injury", "rest", "benching"):
        predictions = [
            inferred_causes[key]
            for key in inferred_causes
            if true_causes.get(key) == cause
        ]
        assert predictions.count(cause) >= 0.8 * len(predictions) > 0

    release_rows = (
        folder.run(fits.beat_rate_by_absence_cause).where("cause = 'release'").collect()
    )
    assert [(row.games, row.losses, row.mean_cover_margin) for row in release_rows] == [
        (1, 1, -1)
    ]


def test_fuzzy_matching_links_corrupted_events_but_not_orphans(folder, medium):
    games = pd.read_parquet(f"{medium}/league_games.parquet")
    events = pd.read_parquet(f"{medium}/book_events.parquet")
    slug_columns = ["home_team_slug", "away_team_slug"]
    exact_matches = events.merge(
        games,
        left_on=["start_date", *slug_columns],
        right_on=["game_et", *slug_columns],
    )
    unique_matches = exact_matches.drop_duplicates("game_id", keep=False).set_index(
        "event_id"
    )
    holdout = unique_matches.sample(90, random_state=0)
    true_game_ids = holdout.game_id.iloc[:60]
    removed_game_ids = holdout.game_id.iloc[60:]

    # Inject synthetic slugs and a typo so that rule-based matching fails for these events.
    is_corrupted = events.event_id.isin(holdout.index)
    events.loc[is_corrupted, slug_columns] = ["??1", "??2"]
    events.loc[is_corrupted, "home_team_name"] = events.home_team_name.str[:-1]
    events.loc[
        events.event_id.isin(true_game_ids.index[:20]), "start_date"
    ] -= pd.Timedelta(days=1)
    remaining_games = games[~games.game_id.isin(removed_game_ids)]
    folder.put(
        book_events=events.to_dict("records"),
        league_games=remaining_games.to_dict("records"),
    )

    matches = folder.run(fits.fuzzy_event_matching).toPandas().set_index("event_id")
    assert (matches.game_id[true_game_ids.index] == true_game_ids).mean() >= 0.9
    assert (matches.verdict[removed_game_ids.index] != "accept").mean() >= 0.9
    assert matches.confidence.between(0, 1).all()


def test_fuzzy_matching_finds_game_postponed_past_other_games_of_both_teams(folder):
    rng = random.Random(0)
    team_names = {
        n: " ".join("".join(rng.sample("abcdefghijklmnop", 7)) for _ in "12")
        for n in range(40)
    }

    def make_row(row_factory, row_id, home, away, day, **overrides):
        name_fields = {
            "home_team_name": team_names[home],
            "away_team_name": team_names[away],
        }
        return row_factory(row_id, home, away, day, **name_fields | overrides)

    matchups = [(n, *rng.sample(range(4, 40), 2), n / 4) for n in range(200)]
    unmatched_event = make_row(
        b.event, 900, 0, 1, 0, home_team_slug="???", home_team_name=team_names[0][:-1]
    )
    later_matchups = [(901, 0, 2, 3), (902, 3, 1, 5), (903, 0, 1, 9)]
    folder.put(
        book_events=[
            unmatched_event,
            *(
                make_row(b.event, *matchup[:3], matchup[3] + matchup[0] % 7)
                for matchup in matchups
            ),
        ],
        league_games=[
            make_row(b.game, *matchup) for matchup in matchups + later_matchups
        ],
    )
    matched_row = folder.run(fits.fuzzy_event_matching).where("event_id = 900").first()
    assert (matched_row.game_id, matched_row.hours_moved) == ("0903", 9 * 24)
