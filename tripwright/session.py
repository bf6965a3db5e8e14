"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on shared accounts and reused trip IDs rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression adds noticeable overhead with a one-second trigger.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_settings_lock = Lock()


@contextmanager
def temporary_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
    alone: bool = True,
) -> Iterator[None]:
    """Temporarily set session config for a call that snapshots it. ``defaults`` apply only to unset keys.

    A lock serializes these calls. Pass ``alone=False`` to skip it for a long-running call whose settings are safe
    for concurrent callers.
    """
    with _settings_lock if alone else nullcontext():
        changes = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        changes.update(overrides or {})
        previous_values = {key: spark.conf.get(key, None) for key in changes}
        for key, value in changes.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripwright").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
