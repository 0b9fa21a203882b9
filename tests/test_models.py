"""Test the ML models against brute-force references, simple baselines and holdout data."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from searchtide import MARKETING
from searchtide.models import (
    forecast,
    intervals,
    neighbours,
    segments,
    suggestions,
    themes,
)
from searchtide.operators.clean import compute_daily_scores
from searchtide.queries import models
from searchtide.queries.sql_parts import (
    CLEAN_ROWS,
    DAILY_SCORES,
    LIST_ENTRIES,
    TRACKED_KEYWORDS,
    render_per_keyword,
)
from searchtide.sources.landed import read_table, table_schema
from tests.awkward import LABELS, tables, write_tables
from tests.support import assert_same_rows, rows_of, settings, fetch_sql_rows

RAW_RELATED_SQL = f"""SELECT scope_id, source_keyword, query FROM raw_related
    WHERE query IS NOT NULL AND source_keyword IN {TRACKED_KEYWORDS}"""
LANDED_RELATED_SQL = (
    f"SELECT scope_id, keyword, query FROM {LIST_ENTRIES} WHERE query IS NOT NULL"
)


def load_query_lists(data_dir, sql):
    lists = defaultdict(set)
    for scope, keyword, query in fetch_sql_rows(data_dir, sql):
        lists[scope, keyword].add(query)
    return lists


def load_forecastable_series(data_dir):
    """Yield the key, daily scores and training cutoff of each series long enough to forecast."""
    series = defaultdict(dict)
    for scope, keyword, _, week, score in fetch_sql_rows(
        data_dir, f"SELECT * FROM {DAILY_SCORES}"
    ):
        series[scope, keyword][week] = score
    for key, scores in series.items():
        last_date = max(scores)
        if sum((last_date - week).days >= 14 for week in scores) >= 28:
            yield key, scores, last_date - dt.timedelta(14)


def test_backtest_covers_last_two_weeks_of_forecastable_series(spark, data_dir):
    expected = [
        (*key, week, scores.get(week))
        for key, scores, cutoff in load_forecastable_series(data_dir)
        for week in (cutoff + dt.timedelta(n) for n in range(1, 15))
    ]
    rows = rows_of(models.interest_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 100 for row in rows)


def test_forecast_beats_last_value_and_mean_baselines(spark, sample_dir):
    train = {
        key: [scores[week] for week in sorted(scores) if week <= cutoff]
        for key, scores, cutoff in load_forecastable_series(sample_dir)
    }
    errors = sum(
        np.abs(
            np.array([pred, train[scope, keyword][-1], np.mean(train[scope, keyword])])
            - actual
        )
        for scope, keyword, _, actual, pred in rows_of(
            models.interest_forecast(spark, sample_dir)
        )
        if actual is not None
    )
    assert errors[0] < 0.9 * min(errors[1:])


def test_holdout_scores_affect_future_forecast_but_not_backtest(spark, small_dir):
    daily_df = compute_daily_scores(read_table(spark, small_dir, "raw_trends"))
    is_holdout = expr("week > max(week) OVER (PARTITION BY scope_id) - 14")
    perturbed_df = daily_df.withColumn("seo", when(is_holdout, 0).otherwise(col("seo")))
    assert_same_rows(
        forecast.backtest(perturbed_df).drop("actual"),
        rows_of(forecast.backtest(daily_df).drop("actual")),
    )
    future_rows = rows_of(forecast.forecast_ahead(daily_df))
    assert set(future_rows) != set(rows_of(forecast.forecast_ahead(perturbed_df)))
    expected_keys = [
        (*key, cutoff + dt.timedelta(n))
        for key, _, cutoff in load_forecastable_series(small_dir)
        for n in range(15, 29)
    ]
    assert_same_rows([row[:3] for row in future_rows], expected_keys)


def assert_good_segments(rows, shares):
    assert sorted(row[0] for row in rows) == sorted(shares)
    if not rows:
        return
    scopes, segment, size, distance = map(np.array, zip(*rows))
    points = np.array([shares[scope] for scope in scopes])
    segment_ids = range(1, min(6, len(np.unique(points, axis=0))) + 1)
    assert set(segment) == set(segment_ids)
    centroids = np.array(
        [points[segment == segment_id].mean(0) for segment_id in segment_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(
        distances[np.arange(len(points)), segment - 1], abs=1e-9
    )
    assert (size == np.bincount(segment)[segment]).all()
    assert np.mean(distance <= distances.min(1) + 1e-9) >= 0.95
    top_idx = points.argmax(1)
    baseline_sse = sum(
        points[top_idx == n].var(0).sum() * np.sum(top_idx == n) for n in set(top_idx)
    )
    assert np.sum(distance**2) <= baseline_sse + 1e-12


def test_segments_converge_and_beat_largest_share_baseline(spark, data_dir):
    sql = f"SELECT scope_id, [{render_per_keyword('sum({column})')}] FROM {CLEAN_ROWS} GROUP BY ALL"
    shares = {
        scope: np.array(sums, float) / sum(sums)
        for scope, sums in fetch_sql_rows(data_dir, sql)
        if sum(sums) > 0
    }
    assert_good_segments(rows_of(models.scope_segments(spark, data_dir)), shares)


@pytest.mark.parametrize("different", [1, 4, 6, 7])
def test_uses_all_segments_given_enough_distinct_points(spark, different):
    offsets = {scope: 10.0 ** -(scope % different + 1) for scope in range(30)}
    shares = {
        scope: [0.6 + delta, 0.1 - delta, 0.1, 0.1, 0.1]
        for scope, delta in offsets.items()
    }
    shares_df = spark.createDataFrame(
        [(scope, *point) for scope, point in shares.items()],
        ["scope_id", *MARKETING.columns],
    )
    result = segments.cluster_scopes(shares_df)
    assert_good_segments(rows_of(result.scopes), shares)
    assert result.segments.agg(F.sum("segment_size")).first()[0] == len(shares)


def assert_near_neighbours(rows, profiles):
    matches = defaultdict(list)
    for scope, rank, neighbour, distance in sorted(rows):
        assert rank == len(matches[scope]) + 1
        matches[scope].append((distance, neighbour))
    k = min(5, len(profiles) - 1)
    points = np.array(list(profiles.values()))
    hits = 0
    assert len(rows) == k * len(profiles)
    for scope, profile in profiles.items():
        assert matches[scope] == sorted(matches[scope])
        assert len({neighbour for _, neighbour in matches[scope]} - {scope}) == k
        radius = np.sort(np.linalg.norm(points - profile, axis=1))[k]
        for distance, neighbour in matches[scope]:
            assert abs(distance - np.linalg.norm(profiles[neighbour] - profile)) < 1e-12
            hits += distance <= radius + 1e-12
    assert hits >= 0.9 * len(rows)


def test_approx_similar_scopes_has_high_recall(spark, data_dir):
    sql = f"""SELECT scope_id, flatten(list(means ORDER BY weekday)) FROM (
        SELECT scope_id, dayofweek(week) AS weekday, [{render_per_keyword("avg({column})")}] AS means
        FROM {CLEAN_ROWS} GROUP BY ALL
    ) GROUP BY ALL"""
    profiles = {
        scope: np.array(means) / sum(means)
        for scope, means in fetch_sql_rows(data_dir, sql)
        if len(means) == 35 and sum(means) > 0
    }
    assert_near_neighbours(
        rows_of(models.approx_similar_scopes(spark, data_dir)), profiles
    )


@pytest.mark.parametrize("scopes", [1, 3, 4500])
def test_nearest_scopes_handles_small_inputs_and_duplicate_profiles(spark, scopes):
    rng = np.random.default_rng(0)
    points = np.tile(rng.dirichlet(np.ones(5), scopes), 7) / 7 + rng.normal(
        0, 0.002, (scopes, 35)
    )
    points[::3] = points[0]
    profiles_df = spark.createDataFrame(
        enumerate(points.tolist()), ["scope_id", "profile"]
    )
    assert_near_neighbours(
        rows_of(neighbours.nearest_scopes(profiles_df, cell_size=128)),
        dict(enumerate(points)),
    )


def check_keyword_model_margin(spark, data_dir):
    """Validate the predictions and return their accuracy gain over the majority-class baseline."""
    known = {query for *_, query in fetch_sql_rows(data_dir, RAW_RELATED_SQL)}
    landed = fetch_sql_rows(data_dir, LANDED_RELATED_SQL)
    new_pairs = {(query, label) for _, label, query in landed if query not in known}
    rows = rows_of(models.new_query_keyword_model(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        {query for query, _ in new_pairs if known}
    )
    for query, keyword, confidence, is_correct in rows:
        assert keyword in LABELS and 0 <= confidence <= 1
        assert is_correct == ((query, keyword) in new_pairs)
    baseline_hits = max(Counter(label for _, label in new_pairs).values(), default=0)
    return (sum(row[3] for row in rows) - baseline_hits) / len(rows) if rows else None


def test_keyword_model_beats_majority_class_baseline(spark, sample_dir):
    assert check_keyword_model_margin(spark, sample_dir) >= 0.4


def test_keyword_model_handles_edge_case_text_and_empty_training_set(
    spark, awkward_dir, tmp_path
):
    assert check_keyword_model_margin(spark, awkward_dir) is not None
    no_training_dir = write_tables(
        tmp_path, {"related_responses": tables()["related_responses"]}
    )
    assert check_keyword_model_margin(spark, no_training_dir) is None


def compute_popularity(lists):
    popularity = defaultdict(Counter)
    for (_, keyword), queries in lists.items():
        popularity[keyword].update(queries)
    return popularity


def assert_five_candidates_each(rows, lists):
    popularity = compute_popularity(lists)
    suggested = defaultdict(list)
    for scope, keyword, rank, query, *_ in sorted(rows):
        assert rank == len(suggested[scope, keyword]) + 1
        suggested[scope, keyword].append(query)
    assert set(suggested) <= set(lists)
    for key, existing in lists.items():
        candidates = popularity[key[1]].keys() - existing
        assert len(suggested[key]) == min(5, len(candidates))
        assert len(suggested[key]) == len(candidates & set(suggested[key]))


def test_suggestions_are_valid_candidates_with_correct_seen_later_flag(spark, data_dir):
    rows = rows_of(models.related_query_suggestions(spark, data_dir))
    assert_five_candidates_each(rows, load_query_lists(data_dir, RAW_RELATED_SQL))
    holdout = load_query_lists(data_dir, LANDED_RELATED_SQL)
    assert all(
        seen == (query in holdout[scope, label])
        for scope, label, _, query, seen in rows
    )


def test_suggestions_beat_popularity_baseline(spark, sample_dir):
    lists = load_query_lists(sample_dir, RAW_RELATED_SQL)
    holdout = load_query_lists(sample_dir, LANDED_RELATED_SQL)
    ranked = {
        keyword: sorted(counts, key=lambda query: (-counts[query], query))
        for keyword, counts in compute_popularity(lists).items()
    }
    baseline_hits = sum(
        len(
            holdout[key].intersection(
                [query for query in ranked[key[1]] if query not in existing][:5]
            )
        )
        for key, existing in lists.items()
    )
    hits = (
        models.related_query_suggestions(spark, sample_dir).filter("seen_later").count()
    )
    assert hits >= 1.1 * baseline_hits


def test_suggests_remaining_candidates_for_nearly_complete_list(spark):
    sizes = {1: 1500, 2: 1503, 3: 1400, 4: 2}
    lists = {
        (scope, "SEO"): {f"query {n}" for n in range(size)}
        for scope, size in sizes.items()
    }
    rows = [
        (scope, line_no, query, 1, keyword)
        for (scope, keyword), queries in lists.items()
        for line_no, query in enumerate(queries)
    ]
    related = spark.createDataFrame(rows, table_schema("raw_related"))
    assert_five_candidates_each(
        rows_of(suggestions.suggest_queries(related, LABELS)), lists
    )


def test_blockwise_top_k_prunes_candidates_without_changing_suggestions(
    spark, monkeypatch
):
    membership = np.random.default_rng(1).random((120, 60)) < 0.4
    rows = [
        (scope, n, f"topic {scope % 4} query {n}", 1, "SEO")
        for scope, n in np.argwhere(membership).tolist()
    ]
    related = spark.createDataFrame(rows, table_schema("raw_related"))
    original_top_k = suggestions._best_favoured
    candidate_counts = []

    def run_suggestions(top_k):
        def spy_top_k(*args):
            candidates = original_top_k(*args[:-1], top_k or args[-1])
            candidate_counts.append(candidates.count())
            return candidates

        monkeypatch.setattr(suggestions, "_best_favoured", spy_top_k)
        return rows_of(suggestions.suggest_queries(related, LABELS))

    unpruned_rows = run_suggestions(1000)
    monkeypatch.setattr(suggestions, "_LISTS_PER_BLOCK", 7)
    assert sorted(run_suggestions(None)) == sorted(unpruned_rows)
    assert candidate_counts[1] <= 8 * len(membership) < candidate_counts[0] / 2


def test_theme_counts_sum_to_distinct_queries_per_scope(spark, data_dir):
    sql = "SELECT scope_id, count(DISTINCT query) n FROM raw_related GROUP BY 1 HAVING n > 0"
    expected = dict(fetch_sql_rows(data_dir, sql))
    totals, names = Counter(), {}
    themes_df = models.related_query_themes(spark, data_dir)
    for scope, theme_id, name, query_count, share in rows_of(themes_df):
        totals[scope] += query_count
        assert name and names.setdefault(theme_id, name) == name
        assert share == pytest.approx(query_count / expected[scope])
    assert totals == expected


def test_themes_recover_synthetic_topics(spark):
    rng = random.Random(4)
    topics = ["garden", "piano", "travel"]
    true_topics = {}
    for topic in topics * 150:
        words = [f"{topic[0]}word{n}" for n in rng.sample(range(25), 2)]
        true_topics[" ".join([topic] * (rng.random() < 0.5) + words)] = topic
    texts = [*true_topics, "unrelated", "", None]
    rows = [(n % 7, n, text, 1, "SEO") for n, text in enumerate(texts)]
    model = themes.fit_themes(
        spark.createDataFrame(rows, table_schema("raw_related")), count=3
    )
    first_word = {
        theme_id: name.split(",")[0] for theme_id, name in rows_of(model.names)
    }
    actual = {
        query: first_word.get(theme_id) for query, theme_id in rows_of(model.queries)
    }
    assert actual == {**true_topics, "unrelated": None, "": None}


@pytest.mark.parametrize(
    "query",
    [
        models.interest_forecast,
        models.scope_segments,
        models.new_query_keyword_model,
        models.related_query_suggestions,
        models.related_query_themes,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, small_dir, query):
    expected = Counter(rows_of(query(spark, small_dir)))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        assert Counter(rows_of(query(spark, small_dir))) == expected


def test_prediction_intervals_contain_point_forecasts(spark, data_dir):
    rows = rows_of(models.forecast_intervals(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in rows], rows_of(models.interest_forecast(spark, data_dir))
    )
    for *_, actual, pred, low, high, covered in rows:
        assert 0 <= low <= pred <= high <= 100
        assert covered == (None if actual is None else low <= actual <= high)


def test_intervals_meet_nominal_coverage_and_beat_percentile_baseline(
    spark, sample_dir
):
    def interval_score(actual, low, high):
        return high - low + 10 * max(low - actual, actual - high, 0)

    baseline = {
        key: np.percentile(
            [score for week, score in scores.items() if week <= cutoff], [10, 90]
        )
        for key, scores, cutoff in load_forecastable_series(sample_dir)
    }
    daily_df = compute_daily_scores(read_table(spark, sample_dir, "raw_trends"))
    backtest_df = intervals.backtest_with_intervals(daily_df)
    rows = rows_of(backtest_df.dropna())
    assert 0.75 <= np.mean([row[-1] for row in rows]) <= 0.85
    model_loss = sum(interval_score(row[3], *row[5:7]) for row in rows)
    assert model_loss <= 0.95 * sum(
        interval_score(row[3], *baseline[row[:2]]) for row in rows
    )

    is_holdout = expr("week > max(week) OVER (PARTITION BY scope_id) - 14")
    perturbed_df = daily_df.withColumn(
        "seo", when(is_holdout, 77).otherwise(col("seo"))
    )
    bounds = (
        df.drop("actual", "covered")
        for df in (backtest_df, intervals.backtest_with_intervals(perturbed_df))
    )
    assert_same_rows(*map(rows_of, bounds))
