"""Fetch health metrics and comparisons between successive fetches of a scope.

Fetches can be heavily skewed toward one scope, so nothing here sorts or collects by scope alone.
"""

from __future__ import annotations

import datetime as dt
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    pmod,
    struct,
    try_divide,
    unix_date,
    when,
)

from searchtide.functions.scores import all_not_null, total_interest
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import filter_valid_rows
from searchtide.operators.ingest import (
    FETCH,
    FETCH_ORDER,
    count_rows_per_fetch,
    name_time_column,
    get_latest_fetch_rows,
    get_latest_fetches,
)
from searchtide.operators.joins import hint_hash_join, skew_join
from searchtide.operators.ordered import exact_spread, with_adjacent_value
from searchtide.operators.parts import aggregate_partitioned
from searchtide.operators.reshape import explode_records, parse_week_date
from searchtide.scratch import materialize

# A response is late if it lands more than this long after its request.
LANDING_DEADLINE = dt.timedelta(hours=1)
# Retries are sent after five minutes. A retry outside this window belongs to a different request.
RETRY_WINDOW = dt.timedelta(hours=1)

# Days per date bucket (``strip``), which packs a fetch's consecutive daily totals into one row.
# A fetch's rows are co-located, so buckets aggregate map-side and far fewer rows are shuffled.
_STRIP_DAYS = 16

# The median holds five copies of a reading: two hash tables as a row, two as a share, and a sort.
_COPIES_OF_A_READING = 5


def get_finalized_days(
    responses: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Return the complete response rows that are not flagged as partial, adding their ``total``."""
    is_final = all_not_null("date", *keywords.columns) & ~col("is_partial").eqNullSafe(
        True
    )
    return responses.filter(is_final).withColumn("total", total_interest(keywords))


def fetch_health_daily(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute daily health metrics by reconciling the request log with the landed responses."""
    response_stats = responses.groupBy("request_id").agg(
        count("*").alias("rows"), F.max("landed_at").alias("last_landed_at")
    )
    is_success = col("interest_status").eqNullSafe(HTTPStatus.OK.value)
    conditions = {
        "retries": col("attempt") > 1,
        "failed": ~is_success,
        "related_rate_limited": col("related_status")
        == HTTPStatus.TOO_MANY_REQUESTS.value,
        "empty_responses": is_success & col("rows").isNull(),
        "late_responses": col("last_landed_at")
        > col("fetched_at") + lit(LANDING_DEADLINE),
    }
    return (
        log.join(response_stats, "request_id", "left")
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            count("*").alias("requests"),
            count_distinct("scope_id").alias("scopes"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            coalesce(F.sum("rows"), lit(0)).alias("landed_rows"),
        )
    )


def retry_outcomes(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Count failed first attempts by status, and how many were retried and recovered.

    A retry is attributed to its scope's latest failed first attempt, if that was at most
    ``RETRY_WINDOW`` earlier. The failure counts as ``rescued`` if rows landed for the retry,
    regardless of the retry's status. Each failure counts once, however often it is retried.
    A null status means a timeout.
    """
    is_success = col("interest_status").eqNullSafe(HTTPStatus.OK.value)
    is_retry = col("attempt") > 1
    first_attempt = when(
        ~is_retry, struct("request_id", "fetched_at", "interest_status")
    )
    attempts = with_adjacent_value(
        log.filter(is_retry | ~is_success).select(*FETCH, "attempt", "interest_status"),
        "failure",
        first_attempt,
        by=["scope_id"],
        order=["fetched_at", "attempt", "request_id"],
    ).withColumn("failure", coalesce(first_attempt, "failure"))
    landed_requests = responses.select(
        "request_id", lit(True).alias("landed")
    ).distinct()
    return (
        attempts.filter(
            col("fetched_at") <= col("failure.fetched_at") + lit(RETRY_WINDOW)
        )
        .join(landed_requests, "request_id", "left")
        .groupBy("failure")
        .agg(
            F.max(is_retry).alias("retried"),
            F.max(is_retry & col("landed")).alias("rescued"),
        )
        .groupBy(col("failure.interest_status").alias("failed_status"))
        .agg(
            count("*").alias("failures"),
            count_if("retried").alias("retries"),
            count_if("rescued").alias("rescued"),
        )
        .withColumn("rescue_rate", try_divide("rescued", "retries"))
    )


def redundant_scopes(scopes: DataFrame, log: DataFrame) -> DataFrame:
    """Find scopes that duplicate the settings of a scope with a lower id, and count their requests.

    Removing them reduces rate limiting. A scope with a null setting is never a duplicate.
    """
    setting_cols = [column for column in scopes.columns if column != "scope_id"]
    complete_scopes = scopes.dropna()
    canonical = complete_scopes.groupBy(setting_cols).agg(
        F.min("scope_id").alias("same_as_scope_id")
    )
    request_counts = log.groupBy("scope_id").count()
    return (
        skew_join(complete_scopes, canonical, setting_cols)
        .filter(col("scope_id") != col("same_as_scope_id"))
        .join(request_counts, "scope_id", "left")
        .select(
            "scope_id", "same_as_scope_id", coalesce("count", lit(0)).alias("requests")
        )
    )


def scope_freshness(
    scopes: DataFrame, log: DataFrame, responses: DataFrame, raw: DataFrame
) -> DataFrame:
    """Report each scope's data age and the number of requests since one last returned data."""
    last_landed = responses.groupBy("scope_id").agg(
        F.max("fetched_at").alias("last_data_at"), F.max("date").alias("landed_date")
    )
    last_landed = materialize(last_landed, "freshness")
    no_data = coalesce(col("fetched_at") > col("last_data_at"), lit(True))
    attempts = (
        skew_join(log, last_landed, "scope_id", "left")
        .groupBy("scope_id")
        .agg(
            F.max("fetched_at").alias("last_attempt_at"),
            count_if(no_data).alias("fruitless"),
        )
    )
    last_stored = raw.groupBy("scope_id").agg(
        F.max(parse_week_date(raw)).alias("stored_date")
    )
    latest_date = greatest("landed_date", "stored_date")
    as_of_date = log.select(F.max("fetched_at").cast("date")).scalar()
    return (
        scopes.join(attempts, "scope_id", "left")
        .join(last_landed, "scope_id", "left")
        .join(last_stored, "scope_id", "left")
        .select(
            "scope_id",
            "last_attempt_at",
            "last_data_at",
            coalesce("fruitless", lit(0)).alias("requests_since"),
            latest_date.alias("newest_date"),
            datediff(as_of_date, latest_date).alias("days_behind"),
        )
    )


def published_fetch_by_run(
    log: DataFrame, responses: DataFrame, raw: DataFrame
) -> DataFrame:
    """Match each logged request to its scope's latest non-empty fetch as of that request.

    A run whose own fetch returned no rows republishes that older fetch, or the stored raw rows.
    """
    fetches = count_rows_per_fetch(responses).withColumn("is_run", lit(False))
    timeline = fetches.unionByName(
        log.select(*FETCH, lit(True).alias("is_run")), allowMissingColumns=True
    )
    # A fetch sorts just before its own log row, so the as-of lookup includes it.
    runs = with_adjacent_value(
        timeline,
        "published",
        when(~col("is_run"), struct(*FETCH_ORDER, "rows")),
        by=["scope_id"],
        order=[*FETCH_ORDER, "is_run"],
    ).filter("is_run")
    stored_counts = raw.groupBy("scope_id").agg(count("*").alias("stored_rows"))
    return skew_join(runs, stored_counts, "scope_id", "left").select(
        "request_id",
        "scope_id",
        "fetched_at",
        col("published.request_id").alias("published_request_id"),
        col("published.fetched_at").alias("published_fetched_at"),
        coalesce("published.rows", "stored_rows", lit(0)).alias("raw_rows"),
        (~col("published.request_id").eqNullSafe(col("request_id"))).alias(
            "kept_old_data"
        ),
    )


def gold_change_feed(
    raw: DataFrame, responses: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Return the dates inserted, deleted or updated by publishing each scope's latest fetch."""
    fetches = materialize(get_latest_fetches(responses), "fetches")
    old_rows = filter_valid_rows(raw, keywords).withColumn("is_new", lit(False))

    def union_with_old(response_rows: DataFrame) -> DataFrame:
        new_rows = filter_valid_rows(name_time_column(response_rows), keywords)
        return old_rows.unionByName(new_rows.withColumn("is_new", lit(True)))

    changes = aggregate_partitioned(
        union_with_old(get_latest_fetch_rows(responses, fetches)),
        ["scope_id", "week"],
        lambda df: _find_changed_dates(df, keywords),
        among=union_with_old(responses),
    )
    # A scope without a fetch keeps its rows, so they must not be reported as deletes.
    return changes.join(
        hint_hash_join(fetches.select("scope_id")), "scope_id", "left_semi"
    )


def _find_changed_dates(rows: DataFrame, keywords: Keywords) -> DataFrame:
    """Return the dates whose old and new sets of scores differ. ``is_new`` marks the new rows."""
    versions = rows.groupBy("scope_id", "week", *keywords.columns).agg(
        (~F.min("is_new")).alias("in_old"), F.max("is_new").alias("in_new")
    )
    in_old = col("in_old")
    in_new = col("in_new")
    total = total_interest(keywords)
    change_type = (
        when(~F.max(in_old), "insert")
        .when(~F.max(in_new), "delete")
        .when(F.max(in_old != in_new), "update")
    )
    dates = versions.groupBy("scope_id", "week").agg(
        change_type.alias("change_type"),
        count_if(in_old).alias("old_rows"),
        count_if(in_new).alias("new_rows"),
        F.max(when(in_old, total)).alias("old_total"),
        F.max(when(in_new, total)).alias("new_total"),
    )
    return dates.filter(col("change_type").isNotNull())


def fetch_rescale_factors(
    responses: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Compute the factor that rescales each fetch to the previous one, using overlapping days."""
    days = _add_date_buckets(get_finalized_days(responses, keywords))
    buckets = days.groupBy(*FETCH, "strip").agg(
        _max_by_offset("total", range(_STRIP_DAYS)).alias("own")
    )
    buckets = materialize(buckets, "strips")
    fetch_pairs = with_adjacent_value(
        buckets.select(*FETCH).distinct(),
        "previous",
        struct(*FETCH),
        by=["scope_id"],
        order=FETCH_ORDER,
    )
    previous = buckets.select(struct(*FETCH), "strip", "own").toDF(
        "previous", "strip", "earlier"
    )
    paired_days = (
        fetch_pairs.join(buckets, list(FETCH))
        .join(previous, ["previous", "strip"], "left")
        .select(*FETCH, "previous", inline_outer(arrays_zip("own", "earlier")))
    )
    in_both = all_not_null("own", "earlier")
    previous_sum, current_sum = (
        F.sum(when(in_both, col(side))) for side in ("earlier", "own")
    )
    previous_id = col("previous.request_id").alias("previous_request_id")
    return paired_days.groupBy(*FETCH, previous_id).agg(
        count_if(in_both).cast("int").alias("shared_days"),
        try_divide(previous_sum, current_sum).alias("factor"),
    )


def partial_day_revisions(
    responses: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Measure each partial day's completeness against the first later fetch that finalizes it.

    Fetches differ in scale, so each reading is normalized by the previous day in the same fetch.
    """
    is_partial = col("is_partial")
    # Partial readings sort after final ones with the same timestamp, so only later fetches match.
    revisions = with_adjacent_value(
        _get_partial_day_ratios(responses, keywords),
        "settled",
        when(~is_partial, struct("request_id", "ratio")),
        by=["scope_id", "week"],
        order=["fetched_at", "is_partial", "request_id"],
        following=True,
    )
    return revisions.filter(is_partial).select(
        *FETCH,
        "week",
        col("ratio").alias("partial_ratio"),
        col("settled.request_id").alias("settled_request_id"),
        col("settled.ratio").alias("settled_ratio"),
        (col("ratio") / col("settled.ratio")).alias("completeness"),
    )


def consensus_daily_share(
    responses: DataFrame, keywords: Keywords = MARKETING, focus: str | None = None
) -> DataFrame:
    """Compute the median, min and max of the focus keyword's daily share across all fetches.

    A single shuffle by scope and day is reused to deduplicate, count equal shares and sort them.
    """
    group_cols = ["scope_id", "week"]
    share = col(keywords.focus(focus).column) / total_interest(keywords)
    readings = (
        name_time_column(get_finalized_days(responses, keywords))
        .filter(col("total") > 0)
        .select("scope_id", "request_id", "week", *keywords.columns)
    )

    def summarize(df: DataFrame) -> DataFrame:
        return exact_spread(
            df.distinct().withColumn("share", share), group_cols, "share"
        )

    daily_stats = aggregate_partitioned(
        readings,
        group_cols,
        summarize,
        among=name_time_column(responses),
        copies=_COPIES_OF_A_READING,
    )
    return daily_stats.select(
        *group_cols,
        col("count").alias("readings"),
        *(col(stat).alias(f"{stat}_share") for stat in ("median", "min", "max")),
    )


def _get_partial_day_ratios(responses: DataFrame, keywords: Keywords) -> DataFrame:
    """Return each fetch's day-over-day ``ratio`` for dates that are partial in any fetch."""
    total = total_interest(keywords)
    is_partial = col("is_partial")
    days = _add_date_buckets(
        responses.filter(all_not_null("date", "is_partial") & (total > 0))
    )
    partial_days = days.filter(is_partial).groupBy("scope_id", "strip")
    partial_days = partial_days.agg(collect_set("place").alias("open_places"))

    # Copy each bucket's last day to offset -1 of the next, whose first day needs the previous day.
    shifts = when(col("place") == _STRIP_DAYS - 1, lit([0, 1])).otherwise(lit([0]))
    buckets = (
        days.withColumn("spill", explode(shifts))
        .withColumns(
            {
                "strip": col("strip") + col("spill"),
                "place": col("place") - col("spill") * _STRIP_DAYS,
                "partial": when(is_partial, total),
                "final": when(~is_partial, total),
            }
        )
        .groupBy(*FETCH, "strip")
        .agg(
            _max_by_offset("partial", range(_STRIP_DAYS)).alias("partial"),
            _max_by_offset("final", range(_STRIP_DAYS)).alias("final"),
            _max_by_offset("final", range(-1, _STRIP_DAYS - 1)).alias("day_before"),
        )
    )
    week = date_from_unix_date((col("strip") * _STRIP_DAYS + col("place")).cast("int"))
    readings = explode_records(
        {
            "is_partial": lit(kind == "partial"),
            "ratio": get(kind, "place") / get("day_before", "place"),
        }
        for kind in ("partial", "final")
    )
    return (
        skew_join(buckets, partial_days, ["scope_id", "strip"])
        .withColumn("place", explode("open_places"))
        .select(*FETCH, week.alias("week"), readings)
        .filter(col("ratio").isNotNull())
    )


def _add_date_buckets(days: DataFrame) -> DataFrame:
    """Add each row's date bucket (``strip``) and its offset within the bucket (``place``)."""
    epoch_day = unix_date("date")
    bucket = floor(epoch_day / _STRIP_DAYS)
    offset = pmod(epoch_day, _STRIP_DAYS)
    return days.withColumns({"strip": bucket, "place": offset})


def _max_by_offset(column: str, offsets: range) -> Column:
    """Build an aggregate that returns an array of the column's maximum at each offset."""
    return array(
        *(expr(f"max({column}) FILTER (WHERE place = {offset})") for offset in offsets)
    )
