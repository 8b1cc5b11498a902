"""Log and metric jobs: request tables, searches, rollups and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import monitoring
from cargobay.session import run_folder, use_utc
from cargobay.sources.tables import read_table, write_new

AS_OF = "2026-03-31 00:00:00"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def access_log_search(spark: SparkSession, root: str, path_regex: str = "^/files",
                      equals: dict | None = None) -> DataFrame:
    """Requests whose path matches a regex and whose fields equal given text."""
    equals = {"status": "500", "httpMethod": "GET"} if equals is None else equals
    log = _read(spark, root, "access_log")
    return monitoring.search_logs(log, time_col="ts", regex={"resourcePath": path_regex}, equals=equals,
                                  columns=["requestId", "ts", "api_key", "resourcePath", "status"])


def api_error_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests, 4xx, 5xx and 5xx rate per API path and UTC hour."""
    return monitoring.error_rate_hourly(_read(spark, root, "access_log"))


def top_api_keys_daily(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The busiest API keys of each UTC day."""
    return monitoring.top_keys_daily(_read(spark, root, "access_log"), k)


def daily_api_usage(spark: SparkSession, root: str, quota: int = 10000) -> DataFrame:
    """Requests used and remaining per API key and day against the quota."""
    return monitoring.daily_usage(_read(spark, root, "access_log"), quota)


def status_breakdown(spark: SparkSession, root: str, category: str = "FrontDoorAccessLog", as_of: str = AS_OF,
                     since_s: int = 3600) -> DataFrame:
    """Requests per HTTP status of one log category in the last hour."""
    return monitoring.status_breakdown(_read(spark, root, "access_log"), category, as_of, since_s)


def access_log_ingest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Typed, deduplicated request table partitioned by day; bad rows quarantined.

    Writes new requests into ``table`` (a folder; a fresh one under the shared
    root when not given), skipping request ids already stored, so running
    again over the same input adds no rows. Returns the stored table.
    """
    table = table or run_folder(spark, "access_requests")
    requests, quarantine = monitoring.ingest_requests(_read(spark, root, "access_log"))
    monitoring.append_new_requests(spark, requests, quarantine, table)
    return spark.read.parquet(f"{table}/requests").select(*monitoring.REQUEST_COLUMNS)


def app_log_search(spark: SparkSession, root: str, since: str = "2026-03-24 00:00:00", until: str = AS_OF,
                   contains: str = "AccessDenied", log_group: str | None = None) -> DataFrame:
    """Function log lines in a time range containing a literal, newest first."""
    equals = {"log_group": log_group} if log_group is not None else None
    rows = monitoring.search_logs(_read(spark, root, "app_log"), since=since, until=until, contains=contains,
                                  equals=equals, columns=["timestamp", "log_group", "request_id", "message"])
    return rows.orderBy(F.col("timestamp").desc())


def latest_log_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest function log lines across all groups."""
    logs = _read(spark, root, "app_log").select("timestamp", "log_group", "request_id", "message")
    return monitoring.latest_rows(logs, n)


def log_retention_split(spark: SparkSession, root: str, as_of: str = AS_OF, retention_days: int = 7,
                        out: str | None = None) -> DataFrame:
    """Lines per function and day, flagged expired past the retention period.

    The kept lines are written to ``out`` (a fresh folder by default),
    partitioned by day; expired days are simply not written, so dropping
    them never deletes anything in place. Kept days are then counted in that
    output, so every line of the log is read once.
    """
    logs = _read(spark, root, "app_log")
    target = out or run_folder(spark, "app_log_kept")
    write_new(spark, monitoring.kept_lines(logs, as_of, retention_days).write.partitionBy("day").format("parquet"),
              target)
    expired = logs.filter(F.col("timestamp") < monitoring.retained_from(as_of, retention_days))
    kept = spark.read.schema(logs.schema.add("day", "date")).parquet(target)
    return monitoring.retention_by_day(expired.unionByName(kept.drop("day")), as_of, retention_days)


def function_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Invocations, duration and peak memory per function and hour from REPORT lines."""
    return monitoring.duration_stats(_read(spark, root, "app_log"))


def error_log_metric(spark: SparkSession, root: str, token: str = "[ERROR]", period_s: int = 300) -> DataFrame:
    """Count of '[ERROR]' lines per function and five-minute period."""
    return monitoring.log_metric(_read(spark, root, "app_log"), token, period_s)


def log_error_alarm(spark: SparkSession, root: str, token: str = "[ERROR]", period_s: int = 300) -> DataFrame:
    """ALARM or OK per function and five-minute period from error lines."""
    return monitoring.log_alarm(_read(spark, root, "app_log"), token, period_s)


def metric_statistics(spark: SparkSession, root: str, period_s: int = 300) -> DataFrame:
    """Sum, average, maximum and samples per metric, dimension and period."""
    return monitoring.metric_statistics(_read(spark, root, "metric_points"), period_s)


def alarm_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """State of every alarm rule per dimension and window."""
    points = _read(spark, root, "metric_points")
    rules = read_table(spark, root, "alarm_rules")
    return monitoring.evaluate_alarms(points, rules)


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of each alarm's state between consecutive evaluated windows."""
    return monitoring.alarm_transitions(alarm_evaluation(spark, root))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.

ACCESS_SEARCH_SQL = """
SELECT requestId, ts, api_key, resourcePath, status FROM access_log
WHERE regexp_matches(resourcePath, '^/files') AND status = '500' AND httpMethod = 'GET'
"""

HOURLY_ERROR_RATE_SQL = """
WITH r AS (SELECT DISTINCT requestId, resourcePath, ts, status FROM access_log)
SELECT resourcePath, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(status, '^4[0-9][0-9]$')) AS errors_4xx,
       count(*) FILTER (WHERE regexp_matches(status, '^5[0-9][0-9]$')) AS errors_5xx,
       count(*) FILTER (WHERE regexp_matches(status, '^5[0-9][0-9]$')) / count(*) AS error_rate
FROM r GROUP BY ALL
"""

TOP_KEYS_DAILY_SQL = """
WITH c AS (SELECT CAST(ts AS DATE) AS day, api_key, count(DISTINCT requestId) AS requests
           FROM access_log WHERE api_key IS NOT NULL GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, api_key) AS INT) AS rank,
             api_key, requests FROM c)
SELECT * FROM r WHERE rank <= 3
"""

DAILY_USAGE_SQL = """
SELECT api_key, CAST(ts AS DATE) AS day, count(DISTINCT requestId) AS used,
       greatest(10000 - count(DISTINCT requestId), 0) AS remaining, count(DISTINCT requestId) > 10000 AS over_quota
FROM access_log WHERE api_key IS NOT NULL GROUP BY ALL
"""

STATUS_LAST_HOUR_SQL = """
SELECT status, count(*) AS requests FROM access_log
WHERE category = 'FrontDoorAccessLog'
  AND ts >= TIMESTAMPTZ '2026-03-30 23:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY status
"""

APP_LOG_SEARCH_SQL = """
SELECT timestamp, log_group, request_id, message FROM app_log
WHERE timestamp >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-31 00:00:00+00'
  AND strpos(message, 'AccessDenied') > 0
"""

LATEST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, log_group, request_id NULLS LAST, message) AS INT) AS rank,
       timestamp, log_group, request_id, message
FROM app_log ORDER BY timestamp DESC, log_group, request_id NULLS LAST, message LIMIT 20
"""

RETENTION_DAYS_SQL = """
SELECT log_group, CAST(timestamp AS DATE) AS day, count(*) AS lines, CAST(timestamp AS DATE) < DATE '2026-03-24' AS expired
FROM app_log GROUP BY ALL
"""

DURATION_STATS_SQL = """
WITH r AS (SELECT log_group, regexp_extract(message, '^REPORT RequestId: ([^\\t ]+)', 1) AS rid,
                  min(timestamp) AS timestamp,
                  min(CAST(regexp_extract(message, '\\tDuration: ([0-9.]+) ms', 1) AS DOUBLE)) AS d,
                  min(CAST(regexp_extract(message, 'Max Memory Used: ([0-9]+) MB', 1) AS BIGINT)) AS m
           FROM app_log WHERE starts_with(message, 'REPORT RequestId: ') GROUP BY 1, 2)
SELECT log_group, date_trunc('hour', timestamp) AS hour, count(*) AS invocations, avg(d) AS avg_duration_ms,
       max(d) AS max_duration_ms, max(m) AS max_memory_mb
FROM r GROUP BY ALL
"""

ERROR_METRIC_SQL = """
SELECT log_group, to_timestamp(floor(epoch(timestamp) / 300) * 300) AS period_start, count(*) AS errors
FROM app_log WHERE strpos(message, '[ERROR]') > 0 GROUP BY ALL
"""

ERROR_ALARM_SQL = """
SELECT log_group, to_timestamp(floor(epoch(timestamp) / 300) * 300) AS period_start,
       count(*) FILTER (WHERE strpos(message, '[ERROR]') > 0) AS errors,
       CASE WHEN count(*) FILTER (WHERE strpos(message, '[ERROR]') > 0) >= 1 THEN 'ALARM' ELSE 'OK' END AS state
FROM app_log GROUP BY ALL
"""

METRIC_PERIODS_SQL = """
SELECT namespace, metric, dimension, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start,
       sum(value) AS sum, sum(value) / count(*) AS average, max(value) AS maximum, count(*) AS samples
FROM metric_points GROUP BY ALL
"""

ALARM_STATES_SQL = """
WITH r AS (SELECT rule, metric, dimension AS rdim, statistic, comparison, threshold, CAST(period_s AS BIGINT) AS period_s,
                  CAST(coalesce(slide_s, period_s) AS BIGINT) AS slide, evaluation_periods AS n FROM alarm_rules),
p AS (SELECT r.*, m.dimension, m.value, epoch_us(m.ts) AS t FROM metric_points m JOIN r
      ON m.metric = r.metric AND (r.rdim IS NULL OR r.rdim = m.dimension)),
x AS (SELECT *, unnest(range(CAST(floor((t - period_s * 1000000) / (slide * 1000000)) AS BIGINT) + 1,
                               CAST(floor(t / (slide * 1000000)) AS BIGINT) + 1)) AS k FROM p),
w AS (SELECT rule, dimension, k, any_value(slide) AS slide, any_value(n) AS n,
             any_value(statistic) AS statistic, any_value(comparison) AS comparison,
             any_value(threshold) AS threshold, sum(value) AS s, count(*) AS c, max(value) AS mx
      FROM x GROUP BY rule, dimension, k),
v AS (SELECT *, CASE statistic WHEN 'Sum' THEN s WHEN 'Average' THEN s / c ELSE mx END AS value FROM w),
b AS (SELECT *, CASE comparison WHEN 'GreaterThanThreshold' THEN value > threshold
                   WHEN 'GreaterThanOrEqualToThreshold' THEN value >= threshold
                   ELSE value < threshold END AS breach FROM v)
SELECT cur.rule, cur.dimension, make_timestamptz(cur.k * cur.slide * 1000000) AS window_start, cur.value,
       CASE WHEN NOT cur.breach THEN 'OK'
            WHEN (SELECT count(*) FILTER (WHERE p.breach) FROM b p WHERE p.rule = cur.rule
                  AND p.dimension = cur.dimension AND p.k > cur.k - cur.n AND p.k <= cur.k) = cur.n THEN 'ALARM'
            WHEN (SELECT count(*) FILTER (WHERE NOT p.breach) FROM b p WHERE p.rule = cur.rule
                  AND p.dimension = cur.dimension AND p.k > cur.k - cur.n AND p.k <= cur.k) > 0 THEN 'OK'
            ELSE 'INSUFFICIENT_DATA' END AS state
FROM b cur
"""

ALARM_TRANSITIONS_SQL = f"""
WITH s AS ({ALARM_STATES_SQL}),
l AS (SELECT rule, dimension, window_start,
             lag(state) OVER (PARTITION BY rule, dimension ORDER BY window_start) AS old_state, state AS new_state
      FROM s)
SELECT * FROM l WHERE old_state IS DISTINCT FROM new_state
"""

REQUEST_TABLE_SQL = """
SELECT DISTINCT requestId, ts, CAST(ts AS DATE) AS day,
       strptime(requestTime, '%d/%b/%Y:%H:%M:%S %z') AS request_time, ip, httpMethod, resourcePath,
       CAST(status AS INT) AS status_code, CASE WHEN responseLength = '-' THEN NULL ELSE CAST(responseLength AS BIGINT) END
       AS response_bytes, api_key, category
FROM access_log
WHERE try_strptime(requestTime, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND TRY_CAST(status AS INT) IS NOT NULL
"""


def function_error_rate_hourly(spark: SparkSession, root: str, token: str = "[ERROR]") -> DataFrame:
    """Invocations, failed invocations and error rate per function and UTC hour."""
    return monitoring.error_rate_by_function(_read(spark, root, "app_log"), token)


FUNCTION_ERROR_RATE_SQL = """
WITH r AS (SELECT log_group, regexp_extract(message, '^REPORT RequestId: ([^\\t ]+)', 1) AS rid,
                  min(timestamp) AS timestamp
           FROM app_log WHERE starts_with(message, 'REPORT RequestId: ') GROUP BY 1, 2),
f AS (SELECT DISTINCT log_group, request_id AS rid FROM app_log
      WHERE strpos(message, '[ERROR]') > 0 AND request_id IS NOT NULL)
SELECT r.log_group, date_trunc('hour', r.timestamp) AS hour, count(*) AS invocations,
       count(f.rid) AS failed, count(f.rid) / count(*) AS error_rate
FROM r LEFT JOIN f ON r.log_group = f.log_group AND r.rid = f.rid GROUP BY ALL
"""


def failed_invocation_traces(spark: SparkSession, root: str, token: str = "[ERROR]", folder: str | None = None
                             ) -> DataFrame:
    """Failed function invocations with their whole traces; error lines without an invocation go to ``unnamed``."""
    logs = _read(spark, root, "app_log")
    folder = folder or run_folder(spark, "failed_invocations")
    write_new(spark, monitoring.unnamed_errors(logs, token).write.format("parquet"), f"{folder}/unnamed")
    return monitoring.failed_invocations(logs, token)


def daily_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """Running cost of the gateway, functions, logs and storage per day and resource."""
    return monitoring.daily_costs(_read(spark, root, "access_log"), _read(spark, root, "app_log"),
                                  _read(spark, root, "object_listing"))


FAILED_TRACES_SQL = """
WITH l AS (SELECT DISTINCT log_group, request_id, "timestamp", message FROM app_log WHERE request_id IS NOT NULL)
SELECT log_group, request_id, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) FILTER (WHERE contains(message, '[ERROR]')) AS errors,
       list(message ORDER BY "timestamp", message) AS trace
FROM l GROUP BY log_group, request_id HAVING count(*) FILTER (WHERE contains(message, '[ERROR]')) > 0
"""

DAILY_COSTS_SQL = r"""
WITH req AS (SELECT DISTINCT requestId, ts, resourcePath FROM access_log),
rep AS (
  SELECT log_group, min("timestamp") AS t,
         min(CAST(regexp_extract(message, 'Billed Duration: ([0-9.]+) ms', 1) AS DOUBLE)) / 1000
           * min(CAST(regexp_extract(message, 'Memory Size: ([0-9]+) MB', 1) AS DOUBLE)) / 1000 AS gb_s
  FROM app_log WHERE starts_with(message, 'REPORT RequestId: ')
  GROUP BY log_group, regexp_extract(message, '^REPORT RequestId: ([^\t ]+)', 1)),
obj AS (SELECT DISTINCT scan_date, bucket, key, size FROM object_listing),
q AS (
  SELECT CAST(ts AS DATE) AS day, 'gateway_requests' AS item, resourcePath AS resource,
         CAST(count(*) AS DOUBLE) AS quantity, 3.50 / 1e6 AS price FROM req GROUP BY 1, 3
  UNION ALL SELECT CAST(t AS DATE), 'function_requests', log_group, count(*), 0.20 / 1e6 FROM rep GROUP BY 1, 3
  UNION ALL SELECT CAST(t AS DATE), 'function_compute', log_group, sum(gb_s), 0.0000166667 FROM rep GROUP BY 1, 3
  UNION ALL SELECT CAST("timestamp" AS DATE), 'log_ingest', log_group, sum(strlen(message)) / 1e9, 0.50
            FROM app_log GROUP BY 1, 3
  UNION ALL SELECT scan_date, 'storage', bucket, sum(size) / 1e9, 0.023 / day(last_day(scan_date))
            FROM obj GROUP BY scan_date, bucket)
SELECT day, item, resource, quantity, quantity * price AS cost FROM q
"""
