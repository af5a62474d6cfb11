"""SparkSession helpers and the library's default Spark configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles with many partitions report only average block sizes, which would hide key skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column slows down jobs that build query plans in a loop.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs can reuse the previous iteration's generated code only while it is still cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Row counts are reported through the listener bus, which drops events when its queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("linkscope").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` and apply ``settings``. The overrides affect only the new session's DataFrames."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A second builder can leave cluster-level settings in a session, where they have no effect.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within the context and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
