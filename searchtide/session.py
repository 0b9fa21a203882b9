"""Spark session configuration. Library functions use the session they are given."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Stored timestamps are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.Lock()
# Maps (session, config key) to (reference count, value before the first override).
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def start_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("searchtide")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[None]:
    """Temporarily override a Spark config setting for the actions run in this context.

    Overrides are reference-counted, so several threads can be in the context at once. The
    original value is restored when the last one exits.
    """
    with _conf_lock:
        ref_count, original_value = _active_conf_overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting, None),
        )
        _active_conf_overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, _ = _active_conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _active_conf_overrides[spark, setting] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)
