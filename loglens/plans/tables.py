"""Delimited-export, counter, cell and point jobs over the tables in a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write (formats, counters, points) write into a fresh folder under the shared
checkpoint folder and return what they read back. The ``*_SQL`` constants
state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import cells, clicks, counters, points, sinks
from loglens.plans import duck
from loglens.plans.clicks import COURSE_CLICKS_DAILY_SQL, COURSE_SEARCH_CLICKS_DAILY_SQL
from loglens.session import accepted_rows, fresh_dir, stored, table_path
from loglens.sources import delimited
from loglens.sources.messages import read_messages

UTC = dt.timezone.utc
RETENTION_AS_OF = dt.datetime(2026, 3, 15, tzinfo=UTC)
RETENTION = dt.timedelta(days=30)
COMPACTED_AT = dt.datetime(2026, 3, 8, tzinfo=UTC)
CUTOVER = dt.datetime(2026, 3, 8, tzinfo=UTC)
OPENING_RUN = "opening-balances"
DELETE_MEASUREMENT = "batch_delay"
DELETE_BEFORE = dt.datetime(2026, 2, 1, tzinfo=UTC)
QUERY_MEASUREMENT = "logtype_count"
QUERY_TAG = "host_service_logtype"
QUERY_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
QUERY_END = dt.datetime(2026, 3, 8, tzinfo=UTC)


def _employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "employee_file")).select("value")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.employee_rows(_employee_lines(spark, data_dir))


def _typed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.typed_rows(_employees(spark, data_dir))


def delimited_scan(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Employee lines as five trimmed string columns with gender decoded.

    All lines are parsed and stored once, in the folder ``parsed`` if one is given; its
    part ``outcome=rejected`` holds malformed lines with their reason.
    """
    rows = delimited.parse_employee_lines(_employee_lines(spark, data_dir))
    return accepted_rows(rows, parsed).select(*delimited.EMPLOYEE_COLUMNS)


def delimited_scan_typed(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Employee rows cast to ``id BIGINT, name, gender, salary BIGINT, expenses BIGINT``.

    Lines are stored as in :func:`delimited_scan`; those without an integer id are malformed, too.
    """
    rows = delimited.with_integer_ids(delimited.parse_employee_lines(_employee_lines(spark, data_dir)))
    return delimited.typed_rows(accepted_rows(rows, parsed).select(*delimited.EMPLOYEE_COLUMNS))


def delimited_scan_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the id and salary columns of the employee rows."""
    return delimited.scan(_employee_lines(spark, data_dir), columns=["id", "salary"])


def delimited_scan_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with gender 'Male' and salary text '50000'."""
    return delimited.scan(_employee_lines(spark, data_dir), equals={"gender": "Male", "salary": "50000"})


def employee_sql_job(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Employee rows exposed as the view ``test``; select those earning 50000 (numeric)."""
    delimited_scan(spark, data_dir, parsed).createOrReplaceTempView("test")
    return spark.sql("SELECT * FROM test WHERE try_cast(salary AS DOUBLE) = 50000")


def pipe_text_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows written as pipe-joined text and read back."""
    target = fresh_dir(spark, "pipe-text")
    sinks.save(_typed_employees(spark, data_dir), target, "error", "pipe")
    return spark.read.text(target).withColumnRenamed("value", "line")


def json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows written as JSON lines and read back."""
    target = fresh_dir(spark, "json-lines")
    sinks.save(_typed_employees(spark, data_dir), target, "error", "json")
    return spark.read.text(target).withColumnRenamed("value", "line")


def save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each save mode applied in turn to one folder, with the outcome and the rows it then holds.

    Steps: ``error`` into a new folder, ``error`` again (refused),
    ``ignore`` (nothing written), ``append`` (rows doubled), ``overwrite``
    (back to one copy), then an unsupported format (refused before the
    folder is touched), and ``json`` with ``overwrite``.
    """
    rows = _typed_employees(spark, data_dir)
    target = fresh_dir(spark, "save-modes")
    steps = [
        ("error", "pipe"),
        ("error", "pipe"),
        ("ignore", "pipe"),
        ("append", "pipe"),
        ("overwrite", "pipe"),
        ("overwrite", "csv"),
        ("overwrite", "json"),
    ]
    results = []
    for i, (mode, fmt) in enumerate(steps, start=1):
        try:
            sinks.save(rows, target, mode, fmt)
            outcome = "written"
        except ValueError:
            outcome = "rejected"
        except Exception as exc:
            if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
                raise
            outcome = "refused"
        held = spark.read.text(target).count()
        results.append((i, mode, fmt, outcome, held))
    return spark.createDataFrame(
        results, "step INT, mode STRING, format STRING, outcome STRING, rows BIGINT"
    )


def _deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "counter_deltas"))


def _store_with_deltas(spark: SparkSession, data_dir: str, name: str) -> counters.CounterStore:
    store = counters.CounterStore(spark, fresh_dir(spark, name))
    store.write_batches(counters.latest_attempts(_deltas(spark, data_dir)))
    return store


def counter_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals: every batch's latest attempt stored once, summed per key."""
    return _store_with_deltas(spark, data_dir, "counters").totals()


def counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored deltas compacted into one row per key, with contributing batches."""
    return _store_with_deltas(spark, data_dir, "counter-rollup").compact()


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored total of each requested key, 0 when absent."""
    lookups = spark.read.parquet(table_path(data_dir, "counter_lookups"))
    totals = counters.key_totals(counters.latest_attempts(_deltas(spark, data_dir)))
    return counters.lookup_totals(lookups, totals)


def counter_compaction_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals of a table compacted on 8 March, and as read with the batches written later."""
    early = F.col("written_at") < F.lit(COMPACTED_AT).cast("timestamp")
    folded, later = _deltas(spark, data_dir).where(early), _deltas(spark, data_dir).where(~early)
    compacted = stored(counters.folded_totals(folded), "compacted")
    before = compacted.select("counter", "row_key", F.col("click_count").alias("compacted_count"))
    return counters.totals_since(compacted, folded, later).join(before, ["counter", "row_key"], "left").select(
        "counter", "row_key", F.coalesce("compacted_count", F.lit(0)).cast("bigint").alias("compacted_count"), "click_count"
    )


def counter_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored click totals that differ from the log, corrected by one further batch."""
    store = _store_with_deltas(spark, data_dir, "counter-repair")
    return repair_counters(store, read_messages(spark, table_path(data_dir, "access_log")), "repair", 0)


def repair_counters(store: counters.CounterStore, messages: DataFrame, run_id: str, batch_id: int) -> DataFrame:
    """Correct the ``course`` and ``search`` totals of ``store`` on every day that the log has course clicks for.

    The corrections are stored as the batch ``(run_id, batch_id)``, which must be new, and returned.
    """
    recounted = stored(clicks.recounted(messages), "recounted")
    held = store.totals().where(F.col("counter").isin("course", "search"))
    found = stored(counters.corrections(held, recounted), "corrections")
    store.write_batch(found.withColumnRenamed("correction", "delta"), run_id, batch_id)
    return found


def counter_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters that start from the old cell store's counts and go on with the increments since the cutover."""
    puts = spark.read.parquet(table_path(data_dir, "cell_puts"))
    return migrate_counters(counters.CounterStore(spark, fresh_dir(spark, "migrated-counters")), puts, _deltas(spark, data_dir), CUTOVER)


def migrate_counters(store: counters.CounterStore, puts: DataFrame, deltas: DataFrame, cutover: dt.datetime) -> DataFrame:
    """Store old counts as one batch and later increments as theirs, and return the balances of ``store``.

    Migrating again replaces the same batches. Cells without a valid count stay in the quarantine
    that :func:`loglens.session.accepted_rows` writes.
    """
    opening = accepted_rows(cells.old_counts(puts, int(cutover.timestamp() * 1000)))
    store.write_batch(opening.withColumnRenamed("click_count", "delta"), OPENING_RUN, 0)
    store.write_batches(counters.latest_attempts(deltas).where(F.col("written_at") >= F.lit(cutover).cast("timestamp")))
    opened = F.col("run_id") == OPENING_RUN
    part = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("delta"))), F.lit(0)).cast("bigint")
    return store.deltas().groupBy("counter", "row_key").agg(
        part(opened).alias("opening_count"), part(~opened).alias("added_count"), F.sum("delta").cast("bigint").alias("click_count")
    )


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell writes applied to a cell store, in which the last write of each cell wins."""
    store = cells.CellStore(spark, fresh_dir(spark, "cells"))
    store.merge(spark.read.parquet(table_path(data_dir, "cell_puts")))
    return store.read()


def observed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and their delta sum, observed during the write itself."""
    target = fresh_dir(spark, "observed")
    seen = sinks.write_observed(_deltas(spark, data_dir), target, "delta")
    return spark.createDataFrame([(seen["rows"], seen["total"])], "rows BIGINT, delta_sum BIGINT")


def _stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_dir(spark, "points")
    writes = spark.read.parquet(table_path(data_dir, "point_writes"))
    points.write_points(points.build_points(writes), target)
    return points.read_points(spark, target)


def points_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted metric writes stored as points partitioned by measurement and day."""
    return _stored_points(spark, data_dir)


def points_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points within 30 days before 2026-03-15, written to a new location."""
    kept = points.within_retention(_stored_points(spark, data_dir), RETENTION_AS_OF, RETENTION)
    target = fresh_dir(spark, "points-retained")
    points.write_points(kept, target, grouped=True)
    return points.read_points(spark, target).select("write_id", "measurement", "time")


def points_downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries of points past their retention, stored before those points are dropped."""
    held = _stored_points(spark, data_dir)
    expired = points.past_retention(held, RETENTION_AS_OF, RETENTION)
    summaries = stored(points.daily_summaries(expired), "points-daily")
    kept = points.within_retention(held, RETENTION_AS_OF, RETENTION)
    points.write_points(kept, fresh_dir(spark, "points-retained"), grouped=True)
    return summaries


def points_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points minus batch_delay points before 2026-02-01, written to a new location."""
    stored = _stored_points(spark, data_dir)
    predicate = (F.col("measurement") == DELETE_MEASUREMENT) & (
        F.col("time") < F.lit(DELETE_BEFORE).cast("timestamp")
    )
    target = fresh_dir(spark, "points-kept")
    points.write_points(points.without_matching(stored, predicate), target, grouped=True)
    return points.read_points(spark, target).select("write_id", "measurement", "time")


def points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logtype_count points with a host_service_logtype tag in the first week of March."""
    return points.points_with_tag(
        _stored_points(spark, data_dir), QUERY_MEASUREMENT, QUERY_TAG, QUERY_START, QUERY_END
    )


# --- The same results in DuckDB SQL -------------------------------------------------

_EMP = f"""SELECT {duck.split('value', ',')} AS parts FROM employee_file"""


def _field(i: int) -> str:
    t = duck.trim_controls(f"parts[{i}]")
    return f"(CASE WHEN {t} = '' THEN NULL ELSE {t} END)"


_GENDER_TEXT = _field(3)
_GENDER = (
    f"(CASE WHEN regexp_full_match({_GENDER_TEXT}, '[+-]?[0-9]+') THEN "
    f"CASE WHEN TRY_CAST({_GENDER_TEXT} AS DECIMAL(38,0)) = 1 THEN 'Male' ELSE 'Female' END END)"
)

DELIMITED_SCAN_SQL = f"""SELECT id, name, gender, salary, expenses FROM (
  SELECT {_field(1)} AS id, {_field(2)} AS name, {_GENDER} AS gender, {_field(4)} AS salary, {_field(5)} AS expenses
  FROM ({_EMP}) WHERE len(parts) = 5) WHERE id IS NOT NULL"""

DELIMITED_SCAN_TYPED_SQL = f"""SELECT * FROM (
  SELECT {duck.int_text('id', padded=False, kind='BIGINT')} AS id, name, gender,
         {duck.int_text('salary', padded=False, kind='BIGINT')} AS salary,
         {duck.int_text('expenses', padded=False, kind='BIGINT')} AS expenses
  FROM ({DELIMITED_SCAN_SQL})) WHERE id IS NOT NULL"""

DELIMITED_SCAN_PRUNED_SQL = f"SELECT id, salary FROM ({DELIMITED_SCAN_SQL})"

DELIMITED_SCAN_FILTERED_SQL = f"SELECT * FROM ({DELIMITED_SCAN_SQL}) WHERE gender = 'Male' AND salary = '50000'"

EMPLOYEE_SQL_JOB_SQL = f"SELECT * FROM ({DELIMITED_SCAN_SQL}) WHERE TRY_CAST(salary AS DOUBLE) = 50000"

PIPE_TEXT_WRITE_SQL = f"""SELECT concat_ws('|', coalesce(CAST(id AS VARCHAR), ''), coalesce(name, ''), coalesce(gender, ''),
       coalesce(CAST(salary AS VARCHAR), ''), coalesce(CAST(expenses AS VARCHAR), '')) AS line
FROM ({DELIMITED_SCAN_TYPED_SQL})"""

_LATEST = """SELECT * FROM counter_deltas d
WHERE attempt = (SELECT max(attempt) FROM counter_deltas e WHERE e.run_id = d.run_id AND e.batch_id = d.batch_id)"""

COUNTER_INCREMENT_SQL = f"""SELECT counter, row_key, CAST(sum(delta) AS BIGINT) AS click_count
FROM ({_LATEST}) GROUP BY counter, row_key"""

COUNTER_ROLLUP_SQL = f"""SELECT counter, row_key, CAST(sum(delta) AS BIGINT) AS click_count,
       CAST(count(DISTINCT (run_id, batch_id)) AS BIGINT) AS batches
FROM ({_LATEST}) GROUP BY counter, row_key"""

COUNTER_LOOKUP_SQL = f"""SELECT l.lookup_id, l.counter, l.row_key, CAST(coalesce(t.click_count, 0) AS BIGINT) AS click_count
FROM counter_lookups l LEFT JOIN ({COUNTER_INCREMENT_SQL}) t ON t.counter = l.counter AND t.row_key = l.row_key"""

COUNTER_COMPACTION_ROUNDTRIP_SQL = f"""SELECT counter, row_key, CAST(coalesce(c.total, 0) AS BIGINT) AS compacted_count, click_count
FROM ({COUNTER_INCREMENT_SQL}) LEFT JOIN (
  SELECT counter, row_key, sum(delta) AS total
  FROM (SELECT *, max(attempt) OVER (PARTITION BY run_id, batch_id) AS latest
        FROM counter_deltas WHERE written_at < TIMESTAMPTZ '2026-03-08 00:00:00+00')
  WHERE attempt = latest GROUP BY counter, row_key) c USING (counter, row_key)"""

COUNTER_REPAIR_JOB_SQL = f"""SELECT counter, row_key, stored_count, recounted_count, recounted_count - stored_count AS correction
FROM (SELECT counter, row_key, coalesce(s.click_count, 0) AS stored_count, coalesce(r.click_count, 0) AS recounted_count
      FROM (SELECT * FROM ({COUNTER_INCREMENT_SQL}) WHERE counter IN ('course', 'search')) s
      FULL JOIN (SELECT 'course' AS counter, day_course AS row_key, click_count FROM ({COURSE_CLICKS_DAILY_SQL})
                 UNION ALL SELECT 'search', day_search_course, click_count FROM ({COURSE_SEARCH_CLICKS_DAILY_SQL})) r
      USING (counter, row_key))
WHERE stored_count <> recounted_count
  AND substr(row_key, 1, 8) IN (SELECT substr(day_course, 1, 8) FROM ({COURSE_CLICKS_DAILY_SQL}))"""

CELL_UPSERT_SQL = """SELECT table_name, rowkey, cf, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, rowkey, cf, qualifier ORDER BY version DESC, put_id DESC) AS r
  FROM cell_puts) WHERE r = 1"""

COUNTER_MIGRATION_JOB_SQL = f"""WITH old AS (
  SELECT CASE table_name WHEN 'course_clickcount' THEN 'course' ELSE 'search' END AS counter, rowkey AS row_key,
         CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS opening
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, rowkey ORDER BY version DESC, put_id DESC) AS r
        FROM cell_puts
        WHERE version < 1772928000000 AND cf = 'info' AND qualifier = 'click_count'
          AND table_name IN ('course_clickcount', 'course_search_clickcount'))
  WHERE r = 1),
added AS (SELECT counter, row_key, sum(delta) AS added FROM ({_LATEST})
          WHERE written_at >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY 1, 2)
SELECT counter, row_key, CAST(coalesce(opening, 0) AS BIGINT) AS opening_count, CAST(coalesce(added, 0) AS BIGINT) AS added_count,
       CAST(coalesce(opening, 0) + coalesce(added, 0) AS BIGINT) AS click_count
FROM (SELECT * FROM old WHERE opening IS NOT NULL) FULL JOIN added USING (counter, row_key)"""

OBSERVED_SUM_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(sum(delta) AS BIGINT) AS delta_sum FROM counter_deltas"

_POINTS = """SELECT write_id, measurement, t AS time, CAST(t AS DATE) AS day, tags,
       fields.count AS count, fields.value AS value, fields.label AS label
FROM (SELECT *, CASE WHEN time = 0 THEN timezone('UTC', arrival_ts)
                     WHEN unit = 'SECONDS' THEN make_timestamp(time * 1000000)
                     WHEN unit = 'MILLISECONDS' THEN make_timestamp(time * 1000)
                     WHEN unit = 'MICROSECONDS' THEN make_timestamp(time) END AS t
      FROM point_writes)"""

POINTS_RETENTION_SQL = f"""SELECT write_id, measurement, time FROM ({_POINTS})
WHERE time >= TIMESTAMP '2026-02-13 00:00:00'"""

_ESCAPED = lambda text: f"regexp_replace({text}, '([, =])', '\\\\\\1', 'g')"
_TAGS = f"[',' || {_ESCAPED('t.key')} || '=' || {_ESCAPED('t.value')} FOR t IN list_sort(map_entries(tags)) IF t.value IS NOT NULL]"

POINTS_DOWNSAMPLE_JOB_SQL = f"""SELECT {_ESCAPED('measurement')} || coalesce(array_to_string({_TAGS}, ''), '') AS series, day,
       CAST(count(*) AS BIGINT) AS points, CAST(sum(count) AS BIGINT) AS count_sum,
       min(value) FILTER (WHERE NOT isnan(value)) AS value_min, max(value) FILTER (WHERE NOT isnan(value)) AS value_max,
       avg(value) FILTER (WHERE NOT isnan(value)) AS value_mean
FROM ({_POINTS}) WHERE time < TIMESTAMP '2026-02-13 00:00:00' GROUP BY 1, 2"""

POINTS_DELETE_SQL = f"""SELECT write_id, measurement, time FROM ({_POINTS})
WHERE NOT coalesce(measurement = '{DELETE_MEASUREMENT}' AND time < TIMESTAMP '2026-02-01 00:00:00', false)"""

POINTS_QUERY_SQL = f"""SELECT write_id, time, tags['{QUERY_TAG}'] AS tag, count, value FROM ({_POINTS})
WHERE measurement = '{QUERY_MEASUREMENT}' AND map_contains(tags, '{QUERY_TAG}')
  AND time >= TIMESTAMP '2026-03-01 00:00:00' AND time < TIMESTAMP '2026-03-08 00:00:00'"""

POINTS_WRITE_SQL = f"SELECT write_id, measurement, time, day, tags, count, value, label FROM ({_POINTS})"
