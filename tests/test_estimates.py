"""Validate sketches, similarity searches and models against exact results or holdout data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarnflow.energy import models as energy_models
from tarnflow.energy import queries as energy
from tarnflow.energy.readings import with_reading_timestamp
from tarnflow.expected_sql import load_expected_sql
from tarnflow.games import models as game_models
from tarnflow.games import queries as games
from tarnflow.games.studios import resolve_credit_names, resolve_studio_names
from tarnflow.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    frame,
    run_duckdb,
    read_table_rows,
    collect_tuples,
)


def query_to_pandas(
    data_dir: str, select_clause: str, query_name: str, trailing_clauses: str = ""
) -> pd.DataFrame:
    return run_duckdb(
        data_dir,
        f"{select_clause} FROM ({load_expected_sql(query_name)}) {trailing_clauses}",
    ).to_pandas()


def assert_estimate_close(estimate: int, values: set) -> None:
    exact_count = len(values - {None, ""})
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_games_and_developers_per_genre(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_games"):
        for genre in set((row["genres"] or "").split(";")) - {""}:
            groups[genre, row["release_year"]].append(row)
            groups[genre, None].append(row)
    for genre, year, n_rows, *estimates in collect_tuples(
        games.approx_genre_distincts(spark, data_dir)
    ):
        rows = groups.pop((genre, year))
        assert n_rows == len(rows)
        for estimate, column in zip(estimates, ("appid", "developer")):
            assert_estimate_close(estimate, {row[column] for row in rows})
    assert not groups


def test_distinct_games_over_time(spark, data_dir):
    appids_by_day = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_games"):
        if row["appid"]:
            appids_by_day[row["processing_timestamp"].date()].append(row["appid"])
    result = collect_tuples(games.approx_games_seen(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(ids)) for day, ids in appids_by_day.items()
    )
    for day, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 30, 9999)):
            window_ids = [
                ids
                for other_day, ids in appids_by_day.items()
                if day - timedelta(window_days) < other_day <= day
            ]
            assert_estimate_close(estimate, set().union(*window_ids))


def test_load_duration_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_readings"):
        if row["valor"] is not None and np.isfinite(row["valor"]):
            timestamp = row["timestamp_origen"]
            groups[timestamp and timestamp[:7], row["tipo"]].append(row["valor"])
    curves_df = energy.approx_load_duration(spark, data_dir)
    for month, tipo, n, min_value, max_value, *quantiles in collect_tuples(curves_df):
        values = np.array(groups.pop((month, tipo)))
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        assert [min_value, *quantiles, max_value] == sorted(
            [min_value, *quantiles, max_value]
        )
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert (values < quantile).sum() <= (probability + 0.005) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.005) * n - 1
    assert not groups


def test_similar_games_approximate_exact_top_k(spark, data_dir):
    catalog = run_duckdb(data_dir, load_expected_sql("current_games")).to_pylist()
    tag_columns = ("genre_set", "category_set")
    tags = {
        game["appid"]: {
            (column, tag) for column in tag_columns for tag in game[column] or []
        }
        for game in catalog
    }
    tags = {appid: game_tags for appid, game_tags in tags.items() if game_tags}

    def jaccard(left_id, right_id):
        intersection_size = len(tags[left_id] & tags[right_id])
        return intersection_size / (
            len(tags[left_id]) + len(tags[right_id]) - intersection_size
        )

    suggestions_df = games.games_more_like_this(spark, data_dir)
    neighbors = defaultdict(list)
    for appid, rank, neighbor_id, similarity in sorted(collect_tuples(suggestions_df)):
        assert neighbor_id != appid and neighbor_id not in neighbors[appid]
        assert (
            similarity == pytest.approx(jaccard(appid, neighbor_id)) and similarity > 0
        )
        assert rank == 1 or similarity <= jaccard(appid, neighbors[appid][-1])
        neighbors[appid].append(neighbor_id)
        assert rank == len(neighbors[appid]) <= 5
    total_similarity = sum(
        jaccard(appid, neighbor_id)
        for appid, ids in neighbors.items()
        for neighbor_id in ids
    )
    optimal_similarity = sum(
        sum(sorted(jaccard(a, b) for b in tags if b != a)[-5:]) for a in tags
    )
    assert total_similarity >= 0.93 * optimal_similarity


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, sample_dir):
    hourly_pdf = query_to_pandas(
        sample_dir,
        "SELECT tipo, utc_hour AS hour_start, median(valor) AS actual",
        "latest_readings",
        "WHERE kind = 'Real' GROUP BY ALL ORDER BY ALL",
    )
    hourly_pdf["hour_start"] = hourly_pdf.hour_start.dt.tz_convert("UTC")
    series_groups = hourly_pdf.groupby("tipo")
    n_holdout = np.minimum(24, series_groups.actual.transform("size") // 5)
    is_holdout = series_groups.cumcount(ascending=False) < n_holdout
    forecast_df = energy.energy_demand_forecast(spark, sample_dir)
    result_pdf = forecast_df.toArrow().to_pandas().sort_values(["tipo", "hour_start"])
    for key in ("tipo", "hour_start"):
        assert list(result_pdf[key]) == list(hourly_pdf[is_holdout][key])
    np.testing.assert_allclose(result_pdf.actual, hourly_pdf[is_holdout].actual)

    train_groups = hourly_pdf[~is_holdout].groupby("tipo").actual
    scale = result_pdf.tipo.map(train_groups.apply(lambda values: values.abs().mean()))
    model_error, baseline_error = (
        ((prediction - result_pdf.actual).abs() / scale).sum()
        for prediction in (
            result_pdf.predicted,
            result_pdf.tipo.map(train_groups.mean()),
        )
    )
    assert model_error <= 0.5 * baseline_error

    raw_df = read_table(spark, sample_dir, "raw_readings")
    holdout_starts_df = forecast_df.groupBy("tipo").agg(
        F.min("hour_start").alias("held_out_from")
    )
    is_unseen = ~col("tipo").startswith("Real:") | (
        col("reading_at") >= col("held_out_from")
    )
    perturbed_df = (
        with_reading_timestamp(raw_df)
        .join(holdout_starts_df, "tipo", "left")
        .withColumn("valor", col("valor") * when(is_unseen, 7).otherwise(1))
        .select(*raw_df.columns)
    )
    perturbed_forecast_df = energy_models.forecast_last_hours(perturbed_df)
    assert_same_rows(perturbed_forecast_df.drop("actual"), forecast_df.drop("actual"))


def test_load_shapes_have_low_within_cluster_variance(spark, sample_dir):
    hourly_pdf = query_to_pandas(
        sample_dir,
        "SELECT tipo, fecha, local_hour, median(valor) AS mw",
        "latest_readings",
        "WHERE kind = 'Real' GROUP BY ALL",
    )
    daily_pdf = hourly_pdf.pivot(
        index=["tipo", "fecha"], columns="local_hour", values="mw"
    ).dropna()
    shapes_pdf = daily_pdf.div(daily_pdf.mean(axis=1), axis=0)[
        daily_pdf.mean(axis=1) > 0
    ]
    result_pdf = (
        energy.energy_load_shape_clusters(spark, sample_dir).toArrow().to_pandas()
    )
    result_pdf = result_pdf.set_index(["tipo", "fecha"]).sort_index()
    assert result_pdf.index.equals(shapes_pdf.index) and set(
        result_pdf.shape_cluster
    ) == {0, 1, 2, 3}

    centroids = shapes_pdf.groupby(result_pdf.shape_cluster).mean().to_numpy()
    distances = np.linalg.norm(shapes_pdf.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (result_pdf.distance**2).sum() <= 0.25 * (
        (shapes_pdf - shapes_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("slopes", [(1,), (1, 5)])
def test_load_shape_clustering_is_scale_invariant(spark, slopes):
    day = date(2026, 1, 1)
    readings = [
        (
            f"Real:{slope}:{scale}",
            scale * (1.1 + slope * hour),
            f"{day}T{hour:02}:00:00Z",
        )
        for slope in slopes
        for scale in (1, 2, 0.7, 333, -1)
        for hour in range(24)
    ]
    rows = [
        (record_id, *reading, None, day) for record_id, reading in enumerate(readings)
    ]
    result = collect_tuples(
        energy_models.cluster_load_shapes(frame(spark, rows, SCHEMAS["raw_readings"]))
    )
    assert len(result) == 4 * len(slopes) and all(
        distance < 1e-9 for *_, distance in result
    )
    clusters = {(tipo.split(":")[1], cluster) for tipo, _, cluster, _ in result}
    assert len(clusters) == len({cluster for _, cluster in clusters}) == len(slopes)


def with_new_games_altered(raw_df, column):
    is_new = col("release_year") == "2025"
    return raw_df.withColumn(column, col(column) * when(is_new, 9).otherwise(1))


def test_popularity_model_ranks_new_games_without_target_leakage(spark, sample_dir):
    scores_df = games.games_popularity_model(spark, sample_dir)
    expected_pdf = query_to_pandas(
        sample_dir,
        "SELECT appid, recommendations >= 100",
        "current_games",
        "WHERE release_year = '2025' AND recommendations IS NOT NULL",
    )
    assert_same_rows(scores_df.drop("score"), expected_pdf.to_numpy().tolist())
    result_pdf = scores_df.toArrow().to_pandas()
    score_diffs = np.subtract.outer(
        result_pdf.score[result_pdf.is_popular].values,
        result_pdf.score[~result_pdf.is_popular].values,
    )
    assert (
        result_pdf.score.between(0, 1).all()
        and (np.sign(score_diffs).mean() + 1) / 2 >= 0.8
    )

    perturbed_df = with_new_games_altered(
        read_table(spark, sample_dir, "raw_games"), "recommendations"
    )
    perturbed_scores_df = game_models.predict_popularity(perturbed_df)
    assert_same_rows(
        perturbed_scores_df.drop("is_popular"), scores_df.drop("is_popular")
    )


def test_price_model_beats_mean_baseline_without_target_leakage(spark, sample_dir):
    paid_games_pdf = query_to_pandas(
        sample_dir, "SELECT *", "current_games", "WHERE price > 0"
    )
    is_new = paid_games_pdf.release_year == "2025"
    prices_df = games.games_price_model(spark, sample_dir)
    expected_prices = paid_games_pdf.loc[is_new, ["appid", "price"]].to_numpy().tolist()
    assert_same_rows(prices_df.select("appid", "price"), expected_prices)
    result_pdf = prices_df.toArrow().to_pandas()
    model_error, baseline_error = (
        np.linalg.norm(prediction - np.log(result_pdf.price))
        for prediction in (
            np.log(result_pdf.predicted_price),
            np.log(paid_games_pdf[~is_new].price).mean(),
        )
    )
    assert model_error <= 0.8 * baseline_error

    perturbed_df = with_new_games_altered(
        read_table(spark, sample_dir, "raw_games"), "price"
    )
    assert_same_rows(
        game_models.predict_prices(perturbed_df).drop("price"), prices_df.drop("price")
    )


@pytest.mark.parametrize("training", ["awkward", "untagged", "none"])
def test_new_games_are_scored_with_poor_or_missing_training_data(
    spark, awkward_dir, training
):
    raw_df = read_table(spark, awkward_dir, "raw_games")
    if training == "untagged":
        raw_df = raw_df.withColumns(
            {"genres": lit(""), "categories": lit(None).cast("string")}
        )
    if training == "none":
        raw_df = raw_df.where(col("release_year") == "2025")
    scores = [row[2] for row in collect_tuples(game_models.predict_popularity(raw_df))]
    prices = [row[2] for row in collect_tuples(game_models.predict_prices(raw_df))]
    assert scores and all(0 <= score <= 1 for score in scores)
    assert prices and all(0 < price < 1000 for price in prices)


def test_studio_names_match_on_normalized_form_and_typos_require_shared_game(spark):
    credits = {
        "1": ["Ñandú & Co", "ÑANDÚ & CO"],
        "2": ["Ñandú & Co"],
        "3": ["Nandu and Co, Ltd. Inc. "],
        "4": ["Harbor Games", "Habror Games", "Harbor Gams"],
        "5": ["Harbor Games"],
        "6": ["Barbor Games"],
        "7": ["Studio 11", "Studio 12"],
        "8": ["!!!", "???", "Ltd.", "", None],
    }
    spellings = [(appid, name) for appid, names in credits.items() for name in names]
    rows = [{"appid": appid, "developer": name} for appid, name in spellings]
    result_df = resolve_studio_names(frame(spark, rows, SCHEMAS["raw_games"]))
    unmatched_names = ["Barbor Games", "Studio 11", "Studio 12", "!!!", "???", "Ltd."]
    expected = [
        ("Ñandú & Co", "Ñandú & Co", "same", 2, 3),
        ("ÑANDÚ & CO", "Ñandú & Co", "normal_form", 1, 3),
        ("Nandu and Co, Ltd. Inc. ", "Ñandú & Co", "normal_form", 1, 3),
        ("Harbor Games", "Harbor Games", "same", 2, 3),
        ("Habror Games", "Harbor Games", "typo", 1, 3),
        ("Harbor Gams", "Harbor Games", "typo", 1, 3),
        *((name, name, "same", 1, 1) for name in unmatched_names),
    ]
    assert_same_rows(result_df, expected)


def test_each_studio_spelling_resolves_to_one_canonical_name(spark, sample_dir):
    rows = read_table_rows(sample_dir, "raw_games")
    spellings = {row[role] for row in rows for role in ("developer", "publisher")} - {
        None,
        "",
    }
    result = collect_tuples(games.studio_name_matching(spark, sample_dir))
    assert sorted(row[0] for row in result) == sorted(spellings)

    def normalize_name(name):
        return name.lower().strip().removesuffix(" inc.")

    assert all(
        normalize_name(spelling) == normalize_name(name)
        for spelling, name, *_ in result
    )
    assert (
        len({row[1] for row in result})
        == len(set(map(normalize_name, spellings)))
        < len(spellings)
    )


def test_credit_names_match_other_credits_and_game_listing(spark):
    # The studio names and typos are synthetic test data.
    credit_rows = [
        ("1", "developer", "Habror Games"),
        ("1", "audio", "Echo Works"),
        ("1", "audio", "Echo Wroks"),
        ("2", "porting", "Echo Works"),
        ("2", "audio", "Echo Forks"),
        ("", "porting", "ECHO-WORKS LLC"),
        ("3", "audio", None),
    ]
    game_rows = [{"appid": appid, "developer": "Harbor Games"} for appid in "12"]
    result_df = resolve_credit_names(
        frame(spark, credit_rows, "appid string, role string, studio_name string"),
        frame(spark, game_rows, SCHEMAS["raw_games"]),
    )
    expected = [
        ("Harbor Games", "Harbor Games", "same", 2, 2),
        ("Habror Games", "Harbor Games", "typo", 1, 2),
        ("Echo Works", "Echo Works", "same", 2, 3),
        ("Echo Wroks", "Echo Works", "typo", 1, 3),
        ("ECHO-WORKS LLC", "Echo Works", "normal_form", 0, 3),
        ("Echo Forks", "Echo Forks", "same", 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_each_credit_spelling_resolves_to_one_canonical_name(spark, sample_dir):
    spellings = {
        row["studio_name"] for row in read_table_rows(sample_dir, "studio_credits")
    }
    for row in read_table_rows(sample_dir, "raw_games"):
        spellings |= {row["developer"], row["publisher"]}
    result = collect_tuples(games.studio_credit_matching(spark, sample_dir))
    assert sorted(row[0] for row in result) == sorted(spellings - {None, ""})
    assert any(matched_by == "typo" for _, _, matched_by, *_ in result)


def test_rarest_tag_in_large_vocabulary_affects_predicted_price(spark):
    common_tags = ";".join(f"common-{n}" for n in range(1_100))
    train_games = [("2024", common_tags, 5.0 + n % 2) for n in range(12)] + [
        ("2024", "", 5.0)
    ] * 5
    train_games += [("2024", "rare", 80.0)] * 5
    new_games = [("2025", "", 1.0), ("2025", "rare", 1.0)]
    rows = [
        {"appid": str(n), "release_year": year, "genres": genres, "price": price}
        for n, (year, genres, price) in enumerate(new_games + train_games)
    ]
    prices_df = game_models.predict_prices(frame(spark, rows, SCHEMAS["raw_games"]))
    predicted_prices = dict(
        collect_tuples(prices_df.select("appid", "predicted_price"))
    )
    assert predicted_prices["1"] > 5 * predicted_prices["0"]
