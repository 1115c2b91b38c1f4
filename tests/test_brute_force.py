"""The dataset builds against a plain pandas re-computation of the same steps.

pandas reads the Parquet files in stored order, so "first stored schedule row" is simply
the first row per game here.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import jobs

LAGS = ["ppr_points", "rec", "targets", "rec_yds", "rec_td", "target_share", "air_yards_share",
        "wopr", "receiving_air_yards"]
ROLLS = ["ppr_points", "targets", "rec_yds", "target_share", "air_yards_share", "wopr",
         "receiving_air_yards"]
PICKS = ["rec_fantasy_points_exp", "rush_fantasy_points_exp", "total_fantasy_points_exp",
         "total_fantasy_points_diff", "expected_air_yards", "opportunity_share", "xp_added",
         "proj_points_week"]


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def brute_force_build(folder, seasons, min_games, with_opportunity, positions_from_players=False):
    st = _read(folder, "player_stats")
    st = st[st["season"].isin(seasons)]
    st = st.sort_values(["stat_id", "revision"], ascending=[True, False], kind="stable")
    st = st.drop_duplicates("stat_id", keep="first")
    if positions_from_players:
        pairs = _read(folder, "players")[["gsis_id", "position"]].drop_duplicates()
        st = st.drop(columns="position").merge(pairs, left_on="player_id", right_on="gsis_id",
                                               how="inner").drop(columns="gsis_id")
    st = st.rename(columns={"receptions": "rec", "receiving_yards": "rec_yds", "receiving_tds": "rec_td"})
    sch = _read(folder, "schedules")
    sch = sch[sch["season"].isin(seasons)].drop_duplicates("game_id", keep="first")
    sch = sch[["game_id", "home_team", "away_team", "spread_line", "total_line", "roof", "surface", "temp", "wind"]]
    df = st.merge(sch, on="game_id", how="left")
    df["is_home"] = np.where(df["team"].isna() | df["home_team"].isna(), np.nan,
                             (df["team"] == df["home_team"]).astype(float))
    df["is_dome"] = df["roof"].fillna("").str.lower().str.contains("dome").astype(float)
    df = df[df["position"] == "WR"]
    off = df[["targets", "rec", "carries"]].fillna(0).sum(axis=1)
    ret = df[["kickoff_return_yards", "kickoff_return_tds", "punt_return_yards", "punt_return_tds"]].fillna(0).sum(axis=1)
    df = df[(off > 0) | ~(ret > 0)].copy()
    df["ppr_points"] = df["rec"] * 1.0 + df["rec_yds"] * 0.1 + df["rec_td"] * 6.0
    df = df.sort_values(["player_id", "season", "week", "stat_id"], kind="stable")
    df["next_week_ppr_points"] = df.groupby("player_id")["ppr_points"].shift(-1)
    df = df[df["next_week_ppr_points"].notna()]
    if min_games:
        games = df.groupby(["player_id", "season"])["stat_id"].transform("size")
        df = df[games >= min_games]
    g = df.groupby("player_id")
    for c in LAGS:
        df[f"{c}_prev_week"] = g[c].shift(1)
    for c in ROLLS:
        prev = g[c].shift(1)
        for k in (3, 5):
            df[f"{c}_rolling_{k}"] = prev.groupby(df["player_id"]).rolling(k, min_periods=1).mean() \
                .reset_index(level=0, drop=True)
    df["ppr_points_minus_roll3"] = df["ppr_points_prev_week"] - df["ppr_points_rolling_3"]
    if with_opportunity:
        ff = _read(folder, "ff_opportunity")
        ff = ff[ff["season"].isin(seasons)][["player_id", "season", "week", *PICKS]]
        df = df.merge(ff, on=["player_id", "season", "week"], how="left")
    return df


def _norm(v):
    """Nulls, NaN and NA to None; integral numbers to int; other floats to 6 decimals."""
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return int(v) if float(v).is_integer() else float(v)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    key = lambda t: tuple((x is None, repr(round(x, 4) if isinstance(x, float) else x)) for x in t)
    return sorted(out, key=key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.mark.parametrize("job,seasons,gate,opp", [
    ("training_dataset", [2021, 2022, 2023, 2024], 4, False),
    ("training_dataset_with_opportunity", list(range(2015, 2025)), None, True),
])
def test_build_matches_brute_force(spark, folder, job, seasons, gate, opp):
    got = getattr(jobs, job)(spark, folder)
    want = brute_force_build(folder, seasons, gate, opp)
    cols = got.columns
    a = _rows(got.collect())
    b = _rows(want[cols].astype(object).itertuples(index=False, name=None))
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))]
    assert bad[:1] == []


def test_schedule_context_matches_brute_force(spark, folder):
    st = _read(folder, "player_stats").sort_values(["stat_id", "revision"], ascending=[True, False])
    st = st.drop_duplicates("stat_id", keep="first")[["stat_id", "game_id", "team"]]
    sch = _read(folder, "schedules").drop_duplicates("game_id", keep="first")
    sch = sch[["game_id", "home_team", "away_team", "spread_line", "total_line", "roof", "surface", "temp", "wind"]]
    df = st.merge(sch, on="game_id", how="left")
    df["is_home"] = np.where(df["team"].isna() | df["home_team"].isna(), np.nan,
                             (df["team"] == df["home_team"]).astype(float))
    df["is_dome"] = df["roof"].fillna("").str.lower().str.contains("dome").astype(float)
    got = jobs.schedule_context(spark, folder)
    a = _rows(got.collect())
    b = _rows(df[got.columns].astype(object).itertuples(index=False, name=None))
    assert len(a) == len(b)
    assert [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))][:1] == []


def test_ridge_and_projections_match_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    data = brute_force_build(folder, list(range(2015, 2025)), None, True)
    run = jobs.modelling_run(spark, folder)
    feats, label = list(run.roles.features), "next_week_ppr_points"
    roll3 = [c for c in data.columns if c.endswith("_rolling_3")]
    complete = data.dropna(subset=list(dict.fromkeys(roll3 + feats + [label])))
    train = complete[complete["season"].between(2015, 2021)]
    valid = complete[complete["season"] == 2022]
    x = train[feats].to_numpy(dtype=float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    scale = np.where(std == 0, 1.0, std)

    def fit(alpha):
        z = (x - mean) / scale
        zc, y = z - z.mean(axis=0), train[label].to_numpy(dtype=float)
        w = np.linalg.solve(zc.T @ zc + alpha * np.eye(len(feats)), zc.T @ (y - y.mean()))
        return lambda df: y.mean() + ((df[feats].to_numpy(dtype=float) - mean) / scale - z.mean(axis=0)) @ w

    models = {a: fit(a) for a in (0.1, 1.0, 10.0)}
    rmse = {a: float(np.sqrt(np.mean((valid[label].to_numpy() - m(valid)) ** 2))) for a, m in models.items()}
    best = min(rmse, key=lambda a: (rmse[a], [0.1, 1.0, 10.0].index(a)))
    assert run.ridge.alpha == best
    preds = run.ridge_predictions().toPandas()
    assert len(preds) == len(complete[complete["season"].between(2015, 2024)])
    # Projections: last regular-season row before 2024 week 6 per player, kept only if complete.
    prior = data[((data["season"] < 2024) | ((data["season"] == 2024) & (data["week"] < 6)))
                 & (data["season_type"] == "REG")]
    prior = prior.sort_values(["player_id", "season", "week", "stat_id"])
    last = prior.groupby("player_id").tail(1)[["player_id", "stat_id"]]
    latest = prior.merge(last, on=["player_id", "stat_id"])
    ok = latest.dropna(subset=list(dict.fromkeys(roll3 + feats)))
    ok = ok.assign(p=models[best](ok)).sort_values(["p", "player_id"], ascending=[False, True])
    ok = ok.drop_duplicates("player_id").head(25)
    got = jobs.weekly_projections(spark, folder).toPandas()
    assert list(got["player_id"]) == list(ok["player_id"])
    assert np.allclose(got["pred_next_week_ppr_ridge"], ok["p"], rtol=1e-6, atol=1e-6)
