"""How often page requests fail shortly after a service's errors, and otherwise.

Requests shrink to counts per second, and errors to the seconds that follow one,
so what is joined grows with the time that the logs cover, not with their traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import compact_seconds
from loglens.operators.logs import log_millis
from loglens.session import stored

_PERIOD = 3600


def seconds_after_errors(logs: DataFrame, within: int = 60) -> DataFrame:
    """``service_name, second``: every second up to ``within`` seconds after an error, once.

    Errors are put in order per service and hour. An error late in an hour also counts
    for the next one, and each second belongs to the last error before it.
    """
    failed = logs.where("log_type = 'ERROR'")
    errors = failed.select("service_name", F.floor(log_millis(F.col("line_timestamp")) / 1000).alias("at")).where("at IS NOT NULL").distinct()
    period = lambda second: F.floor(second / _PERIOD)
    hours = errors.select("*", F.explode(F.sequence(period(F.col("at")), period(F.col("at") + within))).alias("hour"))
    following = F.lead("at").over(Window.partitionBy("service_name", "hour").orderBy("at"))
    first = F.greatest("at", F.col("hour") * _PERIOD)
    last = F.least(F.col("at") + within, following - 1, F.col("hour") * _PERIOD + _PERIOD - 1)
    spans = hours.select("service_name", first.alias("first"), last.alias("last")).where("first <= last")
    return spans.select("service_name", F.explode(F.sequence("first", "last")).alias("second"))


def error_impact(clicks: DataFrame, logs: DataFrame, within: int = 60) -> DataFrame:
    """Failed and other requests up to ``within`` seconds after a service's errors, and at other times.

    ``clicks`` has a row for each request with ``time`` and ``status_code``, ``logs`` one for
    each log line. Both count at their own time. Status codes from 500 to 599 are failures.
    """
    failed = F.col("status_code").between(500, 599)
    seconds = clicks.groupBy(compact_seconds(F.col("time")).alias("second")).agg(
        F.count_if(failed).alias("failed"), F.count_if(~failed).alias("ok")
    )
    requests, after = stored(seconds, "requests-by-second"), stored(seconds_after_errors(logs, within), "seconds-after-errors")
    met = after.join(requests, "second", "left").groupBy("service_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_after") for c in ("failed", "ok")]
    )
    total = lambda c: F.coalesce(requests.agg(F.sum(c)).scalar(), F.lit(0))
    rest = [(total(c) - F.col(f"{c}_after")).alias(f"{c}_else") for c in ("failed", "ok")]
    return met.select("service_name", "failed_after", "ok_after", *rest)
