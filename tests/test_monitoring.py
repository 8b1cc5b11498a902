"""Alarm states, log metrics and rollups on hand-built rows."""

from datetime import datetime, timedelta, timezone

from cargobay.operators import monitoring

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
RULE_COLS = ("rule string, metric string, dimension string, statistic string, comparison string, threshold double, "
             "period_s int, slide_s int, evaluation_periods int")
POINT_COLS = "namespace string, metric string, dimension string, ts timestamp, value double, unit string"


def _points(spark, items):
    rows = [("N", m, d, T0 + timedelta(seconds=s), v, "Count") for m, d, s, v in items]
    return spark.createDataFrame(rows, POINT_COLS)


def test_two_period_rule_states(spark):
    # Sums 11, 11, 10, (no data), 11 against "> 10 for 2 periods".
    rules = spark.createDataFrame([("r", "Errors", "F=a", "Sum", "GreaterThanThreshold", 10.0, 300, None, 2)],
                                  RULE_COLS)
    pts = _points(spark, [("Errors", "F=a", 0, 5.0), ("Errors", "F=a", 10, 6.0), ("Errors", "F=a", 300, 11.0),
                          ("Errors", "F=a", 600, 10.0), ("Errors", "F=a", 1200, 11.0),
                          ("Errors", "F=b", 0, 99.0)])
    got = sorted((r.window_start, r.state) for r in monitoring.evaluate_alarms(pts, rules).collect())
    starts = [T0 + timedelta(seconds=s) for s in (0, 300, 600, 1200)]
    assert [s for _, s in got] == ["INSUFFICIENT_DATA", "ALARM", "OK", "INSUFFICIENT_DATA"]
    assert [w.replace(tzinfo=timezone.utc) if w.tzinfo is None else w for w, _ in got] == starts


def test_sliding_window_and_null_dimension(spark):
    # 15-minute windows every 5 minutes; a NULL rule dimension covers each dimension.
    rules = spark.createDataFrame([("r", "M", None, "Maximum", "GreaterThanOrEqualToThreshold", 5.0, 900, 300, 1)],
                                  RULE_COLS)
    pts = _points(spark, [("M", "d1", 0, 5.0), ("M", "d2", 650, 1.0), ("Other", "d1", 0, 50.0)])
    rows = monitoring.evaluate_alarms(pts, rules).collect()
    by_dim = {}
    for r in rows:
        by_dim.setdefault(r.dimension, []).append(r)
    assert len(by_dim["d1"]) == 3 and all(r.state == "ALARM" for r in by_dim["d1"])
    assert len(by_dim["d2"]) == 3 and all(r.state == "OK" for r in by_dim["d2"])


def test_transitions_start_from_null(spark):
    states = spark.createDataFrame(
        [("r", "d", T0, "OK"), ("r", "d", T0 + timedelta(minutes=5), "OK"),
         ("r", "d", T0 + timedelta(minutes=10), "ALARM"), ("r", "d", T0 + timedelta(minutes=20), "OK")],
        "rule string, dimension string, window_start timestamp, state string")
    got = [(r.old_state, r.new_state) for r in monitoring.alarm_transitions(states).orderBy("window_start").collect()]
    assert got == [(None, "OK"), ("OK", "ALARM"), ("ALARM", "OK")]


def test_log_alarm_counts_only_the_exact_tag(spark):
    logs = spark.createDataFrame(
        [(T0, "/fn/a", "x", "[ERROR] boom"), (T0, "/fn/a", "x", "[error] quiet"),
         (T0 + timedelta(seconds=299), "/fn/a", None, "line\n[ERROR] in trace"),
         (T0 + timedelta(seconds=300), "/fn/a", None, "[INFO] fine"), (T0, "/fn/b", None, "[WARN] w")],
        "timestamp timestamp, log_group string, request_id string, message string")
    got = {(r.log_group, r.errors, r.state) for r in monitoring.log_alarm(logs).collect()}
    assert got == {("/fn/a", 2, "ALARM"), ("/fn/a", 0, "OK"), ("/fn/b", 0, "OK")}
    metric = {(r.log_group, r.errors) for r in monitoring.log_metric(logs).collect()}
    assert metric == {("/fn/a", 2)}


def test_duration_stats_count_repeated_reports_once(spark):
    msg = ("REPORT RequestId: r1\tDuration: 70.50 ms\tBilled Duration: 71 ms\tMemory Size: 512 MB\t"
           "Max Memory Used: 171 MB")
    msg2 = msg.replace("r1", "r2").replace("70.50", "29.50").replace("171", "99")
    logs = spark.createDataFrame([(T0, "/fn/a", "r1", msg), (T0, "/fn/a", "r1", msg), (T0, "/fn/a", "r2", msg2)],
                                 "timestamp timestamp, log_group string, request_id string, message string")
    r = monitoring.duration_stats(logs).collect()[0]
    assert (r.invocations, r.avg_duration_ms, r.max_duration_ms, r.max_memory_mb) == (2, 50.0, 70.5, 171)


def test_access_log_parse_quarantines_bad_rows(spark):
    cols = ("requestId string, ip string, caller string, user string, requestTime string, httpMethod string, "
            "resourcePath string, status string, protocol string, responseLength string, ts timestamp, "
            "api_key string, category string")
    good = ("a", "1.1.1.1", "-", "-", "10/Mar/2026:01:02:03 +0000", "GET", "/files", "200", "HTTP/1.1", "-",
            T0, "k", "FrontDoorAccessLog")
    rows = [good, good, good[:4] + ("bad time",) + good[5:], good[:7] + ("OK",) + good[8:]]
    rows[2] = ("b",) + rows[2][1:]
    rows[3] = ("c",) + rows[3][1:]
    reqs, bad = monitoring.ingest_requests(spark.createDataFrame(rows, cols))
    got = reqs.collect()
    assert len(got) == 1 and got[0].status_code == 200 and got[0].response_bytes is None
    assert sorted(r.requestId for r in bad.collect()) == ["b", "c"]
