"""Team strength from who beat whom (a Bradley-Terry model, season by season)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.aliases import canonical_names


def ratings(winner: np.ndarray, loser: np.ndarray, times: np.ndarray, teams: int) -> np.ndarray:
    """The ratings under which the results are likeliest, held near 0 by half the sum of their squares.

    The function to maximise is strictly concave; Newton steps that are halved
    until they improve it reach its only maximum.
    """
    def worth(s: np.ndarray) -> float:
        return -(times * np.logaddexp(0, s[loser] - s[winner])).sum() - s @ s / 2

    s = np.zeros(teams)
    for _ in range(100):
        upset = 1 / (1 + np.exp(s[winner] - s[loser]))
        slope, bend = -s, np.eye(teams)
        np.add.at(slope, winner, times * upset)
        np.add.at(slope, loser, -times * upset)
        weight = times * upset * (1 - upset)
        for a, b, sign in ((winner, winner, 1), (loser, loser, 1), (winner, loser, -1), (loser, winner, -1)):
            np.add.at(bend, (a, b), sign * weight)
        step = np.linalg.solve(bend, slope)
        while worth(s + step) < worth(s) and np.abs(step).max() > 1e-13:
            step = step / 2
        s = s + step
        if np.abs(step).max() < 1e-12:
            break
    return s


def season_team_strength(matches: DataFrame, seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(season, team, played, won, win_chance)``: each team's chance to beat an average side of its season.

    ``seasons`` has ``match_number, season``. Spark counts how often each side
    beat each other one; only these counts, one for each pair of teams, are
    fitted together.
    """
    results = canonical_names(matches, aliases).join(seasons.select("match_number", "season"), "match_number")
    decided = results.filter("team1 != team2 and winner in (team1, team2)")
    counts = decided.groupBy("season", "winner", F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("loser")).agg(F.count("*").alias("times"))

    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        teams, place = np.unique(pairs[["winner", "loser"]].to_numpy(str), return_inverse=True)
        winner, loser = place.reshape(-1, 2).T
        times = pairs["times"].to_numpy()
        won, lost = (np.bincount(side, times, len(teams)).astype(int) for side in (winner, loser))
        chance = 1 / (1 + np.exp(-ratings(winner, loser, times, len(teams))))
        return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "played": won + lost, "won": won, "win_chance": chance})

    return counts.groupBy("season").applyInPandas(fit, "season string, team string, played long, won long, win_chance double")
