"""Pivot job properties into a wide table with one column per property key."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.names import KEY, TooManyColumns, normalize_column_names
from linkscope.operators.events import tables
from linkscope.operators.rows import create_local_df
from linkscope.storage.scratch import save

# Keys containing any of these words (ASCII case-insensitive) are treated as credentials.
CREDENTIAL_WORDS = ("secret", "password", "token", "credential")
MASK = "***"

MAX_KEYS = 1000

_JOB_COLUMNS = (
    "app_id",
    "job_id",
    "submission_time",
    "completion_time",
    "duration",
    "job_result",
)


def pivot_job_properties(
    events: tables.Events,
    max_keys: int = MAX_KEYS,
    sensitive_words: Sequence[str] = CREDENTIAL_WORDS,
) -> DataFrame:
    """Return finished jobs with one string column per property key, null where a job does not set it.

    Values of keys containing any of ``sensitive_words`` are masked before anything is stored.
    Each column's metadata records its original key and whether it is masked. Raises ``TooManyColumns``
    if there are more than ``max_keys`` distinct keys.
    """
    sensitive_pattern = (
        "(?i)" + "|".join(map(re.escape, sensitive_words))
        if sensitive_words
        else "(?!)"
    )
    masked_properties = F.transform_values(
        "properties",
        lambda key, value: F.when(
            key.rlike(sensitive_pattern) & value.isNotNull(), MASK
        ).otherwise(value),
    )
    jobs_with_duration = tables.with_duration(
        tables.finished_jobs(events), "submission_time", "completion_time"
    )
    jobs = save(
        jobs_with_duration.select(*_JOB_COLUMNS, masked_properties.alias("properties"))
    )
    keys = [
        key
        for (key,) in jobs.select(F.explode(F.map_keys("properties")))
        .distinct()
        .take(max_keys + 1)
    ]
    if len(keys) > max_keys:
        raise TooManyColumns(f"the jobs have more than {max_keys} property keys")
    property_columns = [
        tables.job_property(key).alias(
            name,
            metadata={
                KEY: key,
                "masked": bool(re.search(sensitive_pattern, key, re.ASCII)),
            },
        )
        for key, name in normalize_column_names(keys, _JOB_COLUMNS).items()
    ]
    return jobs.select(*_JOB_COLUMNS, *property_columns)


def describe_properties(jobs: DataFrame) -> DataFrame:
    """Profile each ``property`` column in the output of :func:`pivot_job_properties`.

    Reports the number of ``jobs``, non-null values (``filled``) and ``distinct_values``.
    ``top_value`` is the most frequent value, with ties broken by the smallest value.
    """
    fields = [field for field in jobs.schema if KEY in field.metadata]
    metadata_rows = [
        (index, field.metadata[KEY], field.metadata["masked"])
        for index, field in enumerate(fields)
    ]
    property_values = F.array(*(jobs[field.name] for field in fields)).cast(
        "array<string>"
    )
    property_stats = (
        jobs.select(F.posexplode(property_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS jobs"),
            F.expr("sum(if(value IS NULL, 0, count)) AS filled"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-count, value))).value AS top_value"
            ),
        )
    )
    property_metadata = create_local_df(
        jobs.sparkSession, metadata_rows, "place INT, property STRING, masked BOOLEAN"
    )
    return F.broadcast(property_metadata).join(property_stats, "place").drop("place")
