"""Access logs, function logs, metric rollups and threshold alarms.

Periods are epoch-aligned and half-open, ``[start, start + period)``; days and
hours are UTC. Repeated deliveries of a request (same ``requestId``) are
identical copies and count once wherever a job says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobay.functions import epoch_period_start, ts_lit
from cargobay.operators.ordered import day_chunk, last_before

# Gateway access-log time, e.g. 10/Mar/2026:01:02:03 +0000 (English months).
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# A function's end-of-invocation line.
REPORT_PREFIX = "REPORT RequestId: "
REPORT_REQUEST_ID = r"^REPORT RequestId: ([^\t ]+)"
REPORT_DURATION = r"(?<!Billed )Duration: ([0-9]+(?:\.[0-9]+)?) ms"
REPORT_MAX_MEMORY = r"Max Memory Used: ([0-9]+) MB"
REPORT_BILLED = r"Billed Duration: ([0-9]+(?:\.[0-9]+)?) ms"
REPORT_MEMORY = r"Memory Size: ([0-9]+) MB"

ALARM, OK, INSUFFICIENT = "ALARM", "OK", "INSUFFICIENT_DATA"


# ---------------------------------------------------------------- access log

def parse_access_log(log: DataFrame) -> DataFrame:
    """Typed request rows plus ``parse_error`` (NULL when the row parses)."""
    request_time = F.try_to_timestamp("requestTime", F.lit(ACCESS_TIME_FORMAT))
    status_code = F.col("status").try_cast("int")
    response_bytes = F.when(F.col("responseLength") == "-", F.lit(None).cast("bigint")).otherwise(
        F.col("responseLength").try_cast("bigint")
    )
    typed = log.select(
        "requestId",
        "ts",
        F.to_date("ts").alias("day"),
        request_time.alias("request_time"),
        "ip",
        "httpMethod",
        "resourcePath",
        status_code.alias("status_code"),
        response_bytes.alias("response_bytes"),
        "api_key",
        "category",
        "requestTime",
        F.col("status").alias("status_text"),
    )
    error = F.when(F.col("request_time").isNull(), "unparsable requestTime").when(
        F.col("status_code").isNull(), "unparsable status"
    )
    return typed.withColumn("parse_error", error)


REQUEST_COLUMNS = ["requestId", "ts", "day", "request_time", "ip", "httpMethod", "resourcePath", "status_code",
                   "response_bytes", "api_key", "category"]


def ingest_requests(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into deduplicated typed requests and quarantined rows.

    Returns ``(requests, quarantine)``. Copies of a request are identical, so
    they share their day. The rows are range-partitioned on (day, requestId)
    once: that clusters copies for the deduplication without a second
    shuffle, and gives each task a contiguous run of days, so a partitioned
    write makes few files per day while a large day still spans many tasks.
    """
    parsed = parse_access_log(log)
    good = (
        parsed.filter(F.col("parse_error").isNull())
        .repartitionByRange("day", "requestId")
        .dropDuplicates(["day", "requestId"])
        .select(*REQUEST_COLUMNS)
    )
    bad = parsed.filter(F.col("parse_error").isNotNull()).select(
        "requestId", "ts", "requestTime", F.col("status_text").alias("status"), F.col("parse_error").alias("reason")
    )
    return good, bad


def distinct_requests(log: DataFrame, columns: list[str]) -> DataFrame:
    """One row per requestId (copies are identical) with the given columns."""
    return log.select("requestId", *columns).dropDuplicates(["requestId"])


def search_logs(logs: DataFrame, time_col: str = "timestamp", since=None, until=None, contains: str | None = None,
                regex: dict | None = None, equals: dict | None = None, text_col: str = "message",
                columns: list[str] | None = None) -> DataFrame:
    """Log rows by time range, literal substring, per-column regex and exact values."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(time_col) >= ts_lit(since))
    if until is not None:
        cond = cond & (F.col(time_col) < ts_lit(until))
    if contains is not None:
        cond = cond & F.col(text_col).contains(contains)
    for col, pattern in (regex or {}).items():
        cond = cond & F.col(col).rlike(pattern)
    for col, value in (equals or {}).items():
        cond = cond & (F.col(col) == F.lit(value))
    rows = logs.filter(cond)
    return rows.select(*columns) if columns else rows


def _status_between(lo: int, hi: int) -> Column:
    code = F.when(F.col("status").rlike(r"^[0-9]{3}\z"), F.col("status").try_cast("int"))
    return code.between(lo, hi)


def error_rate_hourly(log: DataFrame) -> DataFrame:
    """Requests, 4xx, 5xx and the 5xx rate per path and UTC hour."""
    rows = distinct_requests(log, ["resourcePath", "ts", "status"])
    return (
        rows.groupBy("resourcePath", epoch_period_start("ts", 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_status_between(400, 499)).alias("errors_4xx"),
            F.count_if(_status_between(500, 599)).alias("errors_5xx"),
        )
        .withColumn("error_rate", F.col("errors_5xx") / F.col("requests"))
    )


def requests_per_key_day(log: DataFrame) -> DataFrame:
    """Distinct requests per API key and UTC day (keyless calls excluded)."""
    rows = distinct_requests(log.filter(F.col("api_key").isNotNull()), ["api_key", "ts"])
    return rows.groupBy("api_key", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("requests"))


def top_keys_daily(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` API keys with most requests per day, ties by key."""
    counts = requests_per_key_day(log)
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("api_key"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "api_key", "requests")


def daily_usage(log: DataFrame, quota: int = 10000) -> DataFrame:
    """Requests used and remaining per API key and day against a daily quota."""
    used = requests_per_key_day(log).withColumnRenamed("requests", "used")
    return used.select(
        "api_key",
        "day",
        "used",
        F.greatest(F.lit(quota) - F.col("used"), F.lit(0)).cast("bigint").alias("remaining"),
        (F.col("used") > quota).alias("over_quota"),
    )


def status_breakdown(log: DataFrame, category: str, as_of, since_s: int = 3600) -> DataFrame:
    """Requests per status text for one category in the window before ``as_of``."""
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {int(since_s)} SECONDS")
    rows = log.filter((F.col("category") == category) & (F.col("ts") >= start) & (F.col("ts") < end))
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("requests")).orderBy(
        F.col("requests").desc(), F.col("status")
    )


# -------------------------------------------------------------- function log

def latest_rows(logs: DataFrame, n: int = 20, order: list[Column] | None = None) -> DataFrame:
    """The newest ``n`` rows with a 1-based rank (a top-k, not a full sort)."""
    if n < 0:
        raise ValueError("n must not be negative")
    order = order or [F.col("timestamp").desc(), F.col("log_group"), F.col("request_id").asc_nulls_last(),
                      F.col("message")]
    top = logs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *logs.columns)


def retention_by_day(logs: DataFrame, as_of, retention_days: int = 7) -> DataFrame:
    """Lines per group and UTC day, and whether the whole day is past retention."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    days = logs.groupBy("log_group", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    day_end = F.to_timestamp(F.date_add("day", 1))
    return days.withColumn("expired", day_end <= cutoff)


def expire_rows(df: DataFrame, as_of, ttl_col: str | None = "ttl", retention_days: int | None = None,
                time_col: str = "timestamp") -> DataFrame:
    """Flag rows as ``expired`` by an epoch-seconds TTL attribute or by age.

    With ``retention_days`` a row expires when ``time_col`` is older than
    ``as_of`` minus that many days (logs keep 7 days, messages 1); otherwise
    it expires when ``ttl_col`` is before ``as_of``, and a NULL TTL never
    expires. Splitting is a filter on the flag.
    """
    now = ts_lit(as_of)
    if retention_days is not None:
        expired = F.col(time_col) < now - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    else:
        expired = F.col(ttl_col).isNotNull() & (F.col(ttl_col) < F.unix_seconds(now))
    return df.withColumn("expired", F.coalesce(expired, F.lit(False)))


def retained_from(as_of, retention_days: int = 7) -> Column:
    """Start of the first UTC day that is not wholly past retention."""
    return F.date_trunc("day", ts_lit(as_of) - F.expr(f"INTERVAL {int(retention_days)} DAYS"))


def kept_lines(logs: DataFrame, as_of, retention_days: int = 7) -> DataFrame:
    """Lines of days still inside retention, with their ``day`` partition column."""
    return logs.filter(F.col("timestamp") >= retained_from(as_of, retention_days)).withColumn("day", F.to_date("timestamp"))


def report_lines(logs: DataFrame) -> DataFrame:
    """Parsed REPORT lines, one per (log_group, request id)."""
    reports = logs.filter(F.col("message").startswith(REPORT_PREFIX)).select(
        "log_group",
        F.regexp_extract("message", REPORT_REQUEST_ID, 1).alias("rid"),
        F.struct(
            "timestamp",
            F.regexp_extract("message", REPORT_DURATION, 1).try_cast("double").alias("duration_ms"),
            F.regexp_extract("message", REPORT_MAX_MEMORY, 1).try_cast("bigint").alias("memory_mb"),
            F.regexp_extract("message", REPORT_BILLED, 1).try_cast("double").alias("billed_ms"),
            F.regexp_extract("message", REPORT_MEMORY, 1).try_cast("bigint").alias("memory_size_mb"),
        ).alias("r"),
    )
    first = reports.groupBy("log_group", "rid").agg(F.min("r").alias("r"))
    return first.select("log_group", "rid", "r.*")


def duration_stats(logs: DataFrame) -> DataFrame:
    """Invocations, average and maximum duration and peak memory per function and hour."""
    rows = report_lines(logs)
    return rows.groupBy("log_group", epoch_period_start("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("invocations"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.max("memory_mb").alias("max_memory_mb"),
    )


def log_metric(logs: DataFrame, token: str = "[ERROR]", period_s: int = 300, value: int = 1) -> DataFrame:
    """Matching lines per function and period, as a metric (periods with matches only)."""
    hits = logs.filter(F.col("message").contains(token))
    return hits.groupBy("log_group", epoch_period_start("timestamp", period_s).alias("period_start")).agg(
        (F.count(F.lit(1)) * value).cast("bigint").alias("errors")
    )


def log_alarm(logs: DataFrame, token: str = "[ERROR]", period_s: int = 300, threshold: int = 1) -> DataFrame:
    """ALARM for every period of a function with at least ``threshold`` matching lines, else OK."""
    per = logs.groupBy("log_group", epoch_period_start("timestamp", period_s).alias("period_start")).agg(
        F.count_if(F.col("message").contains(token)).alias("errors")
    )
    return per.withColumn("state", F.when(F.col("errors") >= threshold, ALARM).otherwise(OK))


# ------------------------------------------------------------------ metrics

STATISTIC_COLUMNS = {"Sum": "sum", "Average": "average", "Maximum": "maximum", "SampleCount": "samples"}


def metric_statistics(points: DataFrame, period_s: int = 300, slide_s: int | None = None, start=None,
                      end=None, stats=tuple(STATISTIC_COLUMNS)) -> DataFrame:
    """Sum, average, maximum and sample count per metric, dimension and period.

    Periods are epoch-aligned; with ``slide_s`` they start every ``slide_s``
    seconds and a point counts in every period covering it. ``start`` and
    ``end`` bound the point times (half-open) before grouping. ``stats``
    picks the statistics returned (Sum, Average, Maximum, SampleCount).
    """
    unknown = [s for s in stats if s not in STATISTIC_COLUMNS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; expected some of {list(STATISTIC_COLUMNS)}")
    if start is not None:
        points = points.filter(F.col("ts") >= ts_lit(start))
    if end is not None:
        points = points.filter(F.col("ts") < ts_lit(end))
    if slide_s is None or slide_s == period_s:
        keyed = points.withColumn("period_start", epoch_period_start("ts", period_s))
    else:
        t = F.unix_micros("ts")
        p_us, s_us = F.lit(period_s * 1_000_000), F.lit(slide_s * 1_000_000)
        ks = F.sequence(_floor_div(t - p_us, s_us).cast("long") + 1, _floor_div(t, s_us).cast("long"))
        keyed = points.withColumn("_k", F.explode(ks)).withColumn(
            "period_start", F.timestamp_micros(F.col("_k") * s_us)).drop("_k")
    out = keyed.groupBy("namespace", "metric", "dimension", "period_start").agg(
        F.sum("value").alias("sum"),
        (F.sum("value") / F.count(F.lit(1))).alias("average"),
        F.max("value").alias("maximum"),
        F.count(F.lit(1)).alias("samples"),
    )
    return out.select("namespace", "metric", "dimension", "period_start",
                      *[STATISTIC_COLUMNS[s] for s in STATISTIC_COLUMNS if s in stats])


def _floor_div(a: Column, b: Column) -> Column:
    return (a - F.pmod(a, b)) / b


RULE_KEYS = ["rule", "dimension", "statistic", "comparison", "threshold", "slide_us", "n", "k"]


def rule_partials(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, dimension and window: sum, count and maximum of the points.

    Windows start at epoch multiples of ``slide_s`` (``period_s`` when NULL)
    and span ``period_s``; ``k`` numbers them (start = k * slide) and a point
    belongs to every window covering it. The three partials merge across
    batches, which is what lets a stream fold late points into old windows.
    The join key is the metric; a NULL rule dimension matches every dimension.
    """
    r = rules.select(
        "rule",
        F.col("metric").alias("r_metric"),
        F.col("dimension").alias("r_dimension"),
        "statistic",
        "comparison",
        "threshold",
        (F.col("period_s").cast("long") * 1_000_000).alias("period_us"),
        (F.coalesce("slide_s", "period_s").cast("long") * 1_000_000).alias("slide_us"),
        F.col("evaluation_periods").cast("int").alias("n"),
    )
    p = points.select("metric", "dimension", F.unix_micros("ts").alias("t_us"), "value")
    joined = p.join(
        r, (p.metric == r.r_metric) & (r.r_dimension.isNull() | (r.r_dimension == p.dimension)), "inner"
    )
    first_k = _floor_div(F.col("t_us") - F.col("period_us"), F.col("slide_us")).cast("long") + 1
    last_k = _floor_div(F.col("t_us"), F.col("slide_us")).cast("long")
    exploded = joined.select(
        "rule", "dimension", "statistic", "comparison", "threshold", "slide_us", "n", "value", "t_us",
        F.explode(F.sequence(first_k, last_k)).alias("k"),
    )
    return exploded.groupBy(*RULE_KEYS).agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("c"), F.max("value").alias("m"),
        F.max("t_us").alias("t_max"),
    )


def windows_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partials per window, then the rule's statistic and breach flag."""
    stats = partials.groupBy(*RULE_KEYS).agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("m").alias("m"))
    value = (
        F.when(F.col("statistic") == "Sum", F.col("s"))
        .when(F.col("statistic") == "Average", F.col("s") / F.col("c"))
        .when(F.col("statistic") == "Maximum", F.col("m"))
    )
    breach = (
        F.when(F.col("comparison") == "GreaterThanThreshold", F.col("value") > F.col("threshold"))
        .when(F.col("comparison") == "GreaterThanOrEqualToThreshold", F.col("value") >= F.col("threshold"))
        .when(F.col("comparison") == "LessThanThreshold", F.col("value") < F.col("threshold"))
        .when(F.col("comparison") == "LessThanOrEqualToThreshold", F.col("value") <= F.col("threshold"))
    )
    valued = stats.withColumn("value", value)
    return valued.select(
        "rule", "dimension", "slide_us", "n", "k",
        F.timestamp_micros(F.col("k") * F.col("slide_us")).alias("window_start"),
        "value",
        F.coalesce(breach, F.lit(False)).alias("breach"),
    )


def rule_windows(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's statistic per dimension and window, with the breach flag."""
    return windows_from_partials(rule_partials(points, rules))


def alarm_states(windows: DataFrame) -> DataFrame:
    """State per window from the window and its ``n - 1`` predecessors.

    Every window is copied forward to the ``n`` windows whose frame holds it
    and regrouped, so the frame is an aggregate rather than an ordered window
    over one (rule, dimension) partition. OK when the window does not breach;
    ALARM when all ``n`` windows have data and breach; OK when one of them
    has data and does not breach; otherwise INSUFFICIENT_DATA.
    """
    fwd = windows.select(
        "rule", "dimension", "value", "breach", "n", "slide_us",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("lag"),
        "k",
    ).withColumn("target", F.col("k") + F.col("lag"))
    frame = fwd.groupBy("rule", "dimension", "target").agg(
        F.max(F.when(F.col("lag") == 0, F.struct("value", "breach", "n", "slide_us"))).alias("self"),
        F.count(F.lit(1)).alias("present"),
        F.count_if("breach").alias("breaching"),
        F.count_if(~F.col("breach")).alias("calm"),
    )
    frame = frame.filter(F.col("self").isNotNull())
    state = (
        F.when(~F.col("self.breach"), OK)
        .when((F.col("present") == F.col("self.n")) & (F.col("breaching") == F.col("self.n")), ALARM)
        .when(F.col("calm") > 0, OK)
        .otherwise(INSUFFICIENT)
    )
    return frame.select(
        "rule",
        "dimension",
        F.timestamp_micros(F.col("target") * F.col("self.slide_us")).alias("window_start"),
        F.col("self.value").alias("value"),
        state.alias("state"),
    )


def evaluate_alarms(points: DataFrame, rules: DataFrame) -> DataFrame:
    """ALARM, OK or INSUFFICIENT_DATA per rule, dimension and window with data."""
    return alarm_states(rule_windows(points, rules))


def alarm_transitions(states: DataFrame) -> DataFrame:
    """Rows where a rule's state for a dimension differs from its previous window's."""
    rows = states.select("rule", "dimension", "window_start", F.col("state").alias("new_state"))
    prev = last_before(rows, ["rule", "dimension"], ["window_start"], F.col("new_state"), day_chunk("window_start"),
                       "old_state")
    return prev.filter(~F.col("old_state").eqNullSafe(F.col("new_state"))).select(
        "rule", "dimension", "window_start", "old_state", "new_state")


def append_new_requests(spark, requests: DataFrame, quarantine: DataFrame, table: str) -> None:
    """Append requests not yet stored (by id) to ``<table>/requests``, by day.

    Only the days present in the new rows are read back for the id check, so
    partition pruning bounds the lookup. Quarantined rows go to
    ``<table>/quarantine``, also deduplicated against earlier runs.
    """
    from cargobay.sources.tables import table_exists

    target = f"{table}/requests"
    new = requests
    if table_exists(spark, target):
        stored = spark.read.parquet(target).select("requestId", "day")
        days = requests.select("day").distinct()
        stored = stored.join(days, "day", "left_semi")
        new = requests.join(stored.select("requestId"), "requestId", "left_anti")
    new.write.mode("append").partitionBy("day").parquet(target)
    qtarget = f"{table}/quarantine"
    qnew = quarantine.dropDuplicates()
    if table_exists(spark, qtarget):
        qnew = qnew.join(spark.read.parquet(qtarget), qnew.columns, "left_anti")
    qnew.write.mode("append").parquet(qtarget)


def error_rate_by_function(logs: DataFrame, token: str = "[ERROR]") -> DataFrame:
    """Invocations and failed invocations per function and UTC hour.

    An invocation is a REPORT line (one per request id); it failed when any
    line of the same request carries the literal error tag. Both sides are
    aggregates keyed by (log_group, request id), joined once.
    """
    runs = report_lines(logs).select("log_group", "rid", "timestamp")
    failed = logs.filter(F.col("message").contains(token) & F.col("request_id").isNotNull()).select(
        "log_group", F.col("request_id").alias("rid")).distinct().withColumn("failed", F.lit(True))
    joined = runs.join(failed, ["log_group", "rid"], "left")
    per_hour = joined.groupBy("log_group", epoch_period_start("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("invocations"), F.count_if(F.coalesce("failed", F.lit(False))).alias("failed"))
    return per_hour.withColumn("error_rate", F.col("failed") / F.col("invocations"))


def failed_invocations(logs: DataFrame, token: str = "[ERROR]") -> DataFrame:
    """Every invocation with an error line: its time span, error count and whole trace in time order.

    Only the lines of failed invocations are gathered. Repeated lines count
    once, and messages of the same instant are in binary order. Lines without
    a request id belong to no invocation (see ``unnamed_errors``).
    """
    lines = logs.filter(F.col("request_id").isNotNull()).select("log_group", "request_id", "timestamp", "message")
    failed = lines.filter(F.col("message").contains(token)).select("log_group", "request_id").distinct()
    gathered = lines.join(failed, ["log_group", "request_id"], "left_semi").groupBy("log_group", "request_id").agg(
        F.sort_array(F.collect_set(F.struct("timestamp", "message"))).alias("lines"))
    return gathered.select(
        "log_group", "request_id",
        F.array_min("lines.timestamp").alias("started_at"),
        F.array_max("lines.timestamp").alias("ended_at"),
        F.size(F.filter("lines.message", lambda m: m.contains(token))).cast("bigint").alias("errors"),
        F.col("lines.message").alias("trace"),
    )


def unnamed_errors(logs: DataFrame, token: str = "[ERROR]") -> DataFrame:
    """Distinct error lines that name no invocation."""
    return logs.filter(F.col("request_id").isNull() & F.col("message").contains(token)).distinct()


# Unit prices in dollars; a GB is 10^9 bytes.
PRICES = {
    "gateway_requests": 3.50 / 1_000_000,
    "function_requests": 0.20 / 1_000_000,
    "function_compute": 0.0000166667,
    "log_ingest": 0.50,
    "storage": 0.023,
}


def daily_costs(access_log: DataFrame, app_log: DataFrame, listing: DataFrame, prices: dict[str, float] = PRICES
                ) -> DataFrame:
    """Quantity and cost per UTC day, cost item and resource, before any free allowance.

    Gateway requests count once per id, function invocations once on the day
    of their first REPORT line, and an object once per daily scan. Storage has
    a monthly price, so one day costs its share of that month.
    """
    requests = distinct_requests(access_log, ["resourcePath", "ts"]).groupBy(
        F.to_date("ts").alias("day"), F.col("resourcePath").alias("resource")).agg(
        F.count(F.lit(1)).cast("double").alias("gateway_requests"))
    gb_seconds = F.col("billed_ms") / 1000 * F.col("memory_size_mb") / 1000
    runs = report_lines(app_log).groupBy(F.to_date("timestamp").alias("day"), F.col("log_group").alias("resource")).agg(
        F.count(F.lit(1)).cast("double").alias("function_requests"),
        F.coalesce(F.sum(gb_seconds), F.lit(0.0)).alias("function_compute"))
    ingested = app_log.groupBy(F.to_date("timestamp").alias("day"), F.col("log_group").alias("resource")).agg(
        (F.sum(F.octet_length("message").cast("bigint")) / 1e9).alias("log_ingest"))
    objects = listing.groupBy("scan_date", "bucket", "key").agg(F.max("size").alias("size"))
    stored = objects.groupBy(F.col("scan_date").alias("day"), F.col("bucket").alias("resource")).agg(
        (F.sum("size") / 1e9).alias("storage"))

    def item(rows: DataFrame, name: str) -> DataFrame:
        price = F.lit(prices[name])
        if name == "storage":
            price = price / F.day(F.last_day("day"))
        return rows.select("day", F.lit(name).alias("item"), "resource", F.col(name).alias("quantity"),
                           (F.col(name) * price).alias("cost"))

    return (item(requests, "gateway_requests").unionByName(item(runs, "function_requests"))
            .unionByName(item(runs, "function_compute")).unionByName(item(ingested, "log_ingest"))
            .unionByName(item(stored, "storage")))
