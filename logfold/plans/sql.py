"""Reference SQL for the jobs in :mod:`logfold.plans.jobs` and the batch flows.

Plain SQL (DuckDB dialect) over the log tables registered as views under
their own names. Each statement states, independently of the Spark code, what
its job returns; tests run both and compare. Parameters are ``str.format``
fields: dates and timestamps as ISO text, strings already quoted.
"""

from __future__ import annotations

_STAGED = 'SELECT *, CAST("timestamp" AS DATE) AS log_date FROM staging_logs'

DAILY_ERROR_COUNTS = f"""
SELECT log_date, service, COUNT(*)::BIGINT AS error_count
FROM ({_STAGED}) s
WHERE level = 'ERROR'
GROUP BY log_date, service
"""

_LATENCY_OVER = """
SELECT endpoint, AVG(response_time_ms)::DOUBLE AS avg_response_time_ms,
       COUNT(*)::BIGINT AS request_count, TIMESTAMP '{{now}}' AS last_updated
FROM ({rows}) s
WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY endpoint
"""

ENDPOINT_LATENCY = _LATENCY_OVER.format(rows=_STAGED)

SERVICE_HEALTH = f"""
SELECT service, log_date, COUNT(*)::BIGINT AS total_requests,
       COUNT(*) FILTER (WHERE level = 'ERROR')::BIGINT AS error_count,
       COUNT(*) FILTER (WHERE level IN ('INFO', 'DEBUG')
                        OR status_code BETWEEN 200 AND 299)::BIGINT AS success_count,
       AVG(response_time_ms)::DOUBLE AS avg_response_time_ms
FROM ({_STAGED}) s
GROUP BY service, log_date
"""

ERROR_METRICS = """
SELECT log_date, service, error_count FROM rollup_errors
WHERE service = {service} AND log_date >= DATE '{start_date}' AND log_date <= DATE '{end_date}'
ORDER BY log_date DESC, error_count DESC, service
"""

ERROR_REPORT = """
SELECT log_date, service, error_count FROM rollup_errors
ORDER BY log_date DESC, error_count DESC, service
"""

LATENCY_METRICS = """
SELECT endpoint, avg_response_time_ms, request_count, last_updated FROM rollup_latency
WHERE request_count >= {min_requests}
ORDER BY avg_response_time_ms DESC, endpoint
"""

LATENCY_REPORT = """
SELECT endpoint, avg_response_time_ms, request_count, last_updated FROM rollup_latency
ORDER BY avg_response_time_ms DESC, endpoint
"""

_HEALTH_COLUMNS = (
    "service, log_date, total_requests, error_count, success_count, avg_response_time_ms"
)

HEALTH_METRICS = f"""
SELECT {_HEALTH_COLUMNS},
       ROUND(error_count::DOUBLE / (CASE WHEN total_requests = 0 THEN 1
                                         ELSE total_requests END)::DOUBLE * 100.0, 2)
         AS error_rate_percent
FROM rollup_health WHERE log_date = DATE '{{log_date}}'
ORDER BY error_rate_percent DESC, service
"""

_HEALTH_REPORT_OVER = f"""
SELECT {_HEALTH_COLUMNS},
       ROUND(error_count::DOUBLE / NULLIF(total_requests, 0)::DOUBLE * 100.0, 2)
         AS error_rate_percent
FROM ({{rows}}) h WHERE log_date = DATE '{{{{as_of}}}}'
ORDER BY error_rate_percent DESC NULLS FIRST, service
"""

HEALTH_REPORT = _HEALTH_REPORT_OVER.format(rows="SELECT * FROM rollup_health")
HEALTH_REPORT_FROM_STAGING = _HEALTH_REPORT_OVER.format(rows=SERVICE_HEALTH)

_TOP_ERRORS_OVER = """
SELECT service, SUM(error_count)::BIGINT AS total_errors
FROM ({rows}) e
WHERE log_date >= DATE '{{as_of}}' - INTERVAL {{days}} DAY
GROUP BY service
ORDER BY total_errors DESC, service
LIMIT {{k}}
"""

TOP_ERROR_SERVICES = _TOP_ERRORS_OVER.format(rows="SELECT * FROM rollup_errors")
WEEKLY_TOP_ERROR_SERVICES = _TOP_ERRORS_OVER.format(rows=DAILY_ERROR_COUNTS)

_SLOWEST_OVER = """
SELECT endpoint, avg_response_time_ms, request_count
FROM ({rows}) l
WHERE request_count >= {{min_requests}}
ORDER BY avg_response_time_ms DESC, endpoint
LIMIT {{k}}
"""

SLOWEST_ENDPOINTS = _SLOWEST_OVER.format(rows="SELECT * FROM rollup_latency")
SLOWEST_ENDPOINTS_FROM_STAGING = _SLOWEST_OVER.format(rows=ENDPOINT_LATENCY)

UPSERTED_ERROR_COUNTS = f"""
WITH fresh AS ({DAILY_ERROR_COUNTS})
SELECT log_date, service, error_count FROM fresh
UNION ALL
SELECT e.log_date, e.service, e.error_count FROM rollup_errors e
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.log_date = e.log_date AND f.service = e.service)
"""

UPSERTED_ENDPOINT_LATENCY = f"""
WITH fresh AS ({ENDPOINT_LATENCY})
SELECT endpoint, avg_response_time_ms, request_count, last_updated FROM fresh
UNION ALL
SELECT l.endpoint, l.avg_response_time_ms, l.request_count, l.last_updated FROM rollup_latency l
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.endpoint = l.endpoint)
"""

UPSERTED_SERVICE_HEALTH = f"""
WITH fresh AS ({SERVICE_HEALTH})
SELECT {_HEALTH_COLUMNS} FROM fresh
UNION ALL
SELECT h.service, h.log_date, h.total_requests, h.error_count, h.success_count,
       h.avg_response_time_ms
FROM rollup_health h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.service = h.service AND f.log_date = h.log_date)
"""

APPENDED_STAGING = f"""
SELECT id, "timestamp", service, level, endpoint, response_time_ms, status_code, message,
       ingestion_time, log_date
FROM ({_STAGED}) s
"""

LATENCY_AFTER_PURGE = f"""
WITH first_fresh AS ({ENDPOINT_LATENCY}),
first AS (
  SELECT * FROM first_fresh
  UNION ALL
  SELECT l.* FROM rollup_latency l
  WHERE NOT EXISTS (SELECT 1 FROM first_fresh f WHERE f.endpoint = l.endpoint)
),
second_fresh AS ({_LATENCY_OVER.format(
    rows=_STAGED + " WHERE CAST(\"timestamp\" AS DATE) >= DATE '{cutoff}'")})
SELECT * FROM second_fresh
UNION ALL
SELECT p.* FROM first p
WHERE NOT EXISTS (SELECT 1 FROM second_fresh s WHERE s.endpoint = p.endpoint)
"""

ERROR_INCIDENTS = """
WITH errors AS (
  SELECT *, "timestamp" - LAG("timestamp") OVER w > INTERVAL 30 MINUTES AS pause
  FROM staging_logs WHERE level = 'ERROR' WINDOW w AS (PARTITION BY service ORDER BY "timestamp")
),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE pause) OVER (PARTITION BY service ORDER BY "timestamp") AS incident
  FROM errors
)
SELECT service, MIN("timestamp") AS started_at, MAX("timestamp") AS ended_at,
       COUNT(*)::BIGINT AS error_count, COUNT(DISTINCT endpoint)::BIGINT AS endpoints
FROM numbered
GROUP BY service, incident
"""

ERROR_PATTERNS = r"""
SELECT service, regexp_replace(regexp_extract(message, '^[^\n\r]*'), '[0-9]+', '#', 'g') AS pattern,
       COUNT(*)::BIGINT AS error_count, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen,
       COUNT(DISTINCT CAST("timestamp" AS DATE))::BIGINT AS days
FROM staging_logs
WHERE level = 'ERROR' AND message IS NOT NULL
GROUP BY ALL
"""

LATENCY_REGRESSIONS = """
WITH timed AS (
  SELECT endpoint, response_time_ms AS ms,
         DATE '{as_of}' - CAST("timestamp" AS DATE) BETWEEN 0 AND 6 AS recent
  FROM staging_logs
  WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL
    AND DATE '{as_of}' - CAST("timestamp" AS DATE) BETWEEN 0 AND 13
),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY endpoint, recent) AS n,
         COUNT(*) OVER (PARTITION BY endpoint, recent ORDER BY ms) AS up_to
  FROM timed
),
weeks AS (
  SELECT endpoint, recent, ANY_VALUE(n) AS n, MIN(ms) FILTER (WHERE up_to * 100 >= n * 95) AS p95
  FROM ranked GROUP BY endpoint, recent HAVING ANY_VALUE(n) >= 10
)
SELECT a.endpoint, b.n, a.n, b.p95, a.p95, a.p95::BIGINT - b.p95 AS p95_change
FROM weeks a JOIN weeks b ON a.endpoint = b.endpoint AND a.recent AND NOT b.recent
ORDER BY p95_change DESC, endpoint
"""

_MEANS_DIFFER = """((f.avg_response_time_ms IS NULL) <> (s.avg_response_time_ms IS NULL)
  OR abs(f.avg_response_time_ms - s.avg_response_time_ms)
     > 1e-9 * greatest(abs(f.avg_response_time_ms), abs(s.avg_response_time_ms)))"""

AUDITED_ROLLUPS = f"""
SELECT * FROM (
  SELECT 'daily_error_counts' AS rollup, f.service AS name, f.log_date,
         CASE WHEN s.service IS NULL THEN 'missing'
              WHEN f.error_count IS DISTINCT FROM s.error_count THEN 'stale' END AS problem
  FROM ({DAILY_ERROR_COUNTS}) f LEFT JOIN rollup_errors s
    ON f.service = s.service AND f.log_date = s.log_date
  UNION ALL
  SELECT 'endpoint_latency', f.endpoint, NULL,
         CASE WHEN s.endpoint IS NULL THEN 'missing'
              WHEN f.request_count IS DISTINCT FROM s.request_count OR {_MEANS_DIFFER} THEN 'stale' END
  FROM ({ENDPOINT_LATENCY.format(now="2000-01-01")}) f LEFT JOIN rollup_latency s ON f.endpoint = s.endpoint
  UNION ALL
  SELECT 'service_health', f.service, f.log_date,
         CASE WHEN s.service IS NULL THEN 'missing'
              WHEN f.total_requests IS DISTINCT FROM s.total_requests
                OR f.error_count IS DISTINCT FROM s.error_count
                OR f.success_count IS DISTINCT FROM s.success_count OR {_MEANS_DIFFER} THEN 'stale' END
  FROM ({SERVICE_HEALTH}) f LEFT JOIN rollup_health s ON f.service = s.service AND f.log_date = s.log_date
)
WHERE problem IS NOT NULL
"""

STAGING_WITHOUT_DOUBLE_LOADS = f"""
SELECT id, "timestamp", service, level, endpoint, response_time_ms, status_code, message,
       ingestion_time, log_date
FROM ({_STAGED}) s
QUALIFY ROW_NUMBER() OVER (PARTITION BY "timestamp", service, level, endpoint, response_time_ms,
                                        status_code, message ORDER BY id) = 1
"""

# Error counts after the spellings of each service were merged; {outer} matches white space
# at either end of a name.
UNIFIED_ERROR_COUNTS = """
WITH fresh AS (
    SELECT CAST(timestamp AS DATE) AS log_date, regexp_replace(lower(service), '{outer}', '', 'g') AS service,
           count(*) AS error_count
    FROM staging_logs WHERE level = 'ERROR' GROUP BY ALL
), stored AS (
    SELECT log_date, regexp_replace(lower(service), '{outer}', '', 'g') AS service,
           CAST(sum(error_count) AS BIGINT) AS error_count
    FROM rollup_errors GROUP BY ALL
)
SELECT log_date, service, error_count FROM fresh
UNION ALL
SELECT log_date, service, error_count FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.log_date = s.log_date AND f.service = s.service)
"""

# Staged rows after all account numbers that end in 7 were erased.
STAGING_WITHOUT_ACCOUNTS = """
WITH erased AS (
    SELECT list(DISTINCT account) AS accounts FROM (
        SELECT regexp_extract(endpoint, '^/accounts/([0-9]+)', 1) AS account FROM staging_logs
        UNION ALL SELECT regexp_extract(endpoint, '^/accounts/([0-9]+)', 1) FROM rollup_latency)
    WHERE account LIKE '%7'
)
SELECT id, timestamp, service, level,
       CASE WHEN list_contains(accounts, regexp_extract(endpoint, '^/accounts/([0-9]+)', 1))
            THEN regexp_replace(endpoint, '^/accounts/[0-9]+', '/accounts/x') ELSE endpoint END AS endpoint,
       response_time_ms, status_code,
       CASE WHEN message = '' THEN '' ELSE array_to_string(list_transform(
            regexp_extract_all(message, '[0-9]+|[^0-9]+'),
            lambda p: CASE WHEN list_contains(accounts, p) THEN 'x' ELSE p END), '') END AS message,
       ingestion_time, CAST(timestamp AS DATE) AS log_date
FROM staging_logs, erased
"""

# Records that an archive holds after all days before the cutoff have moved into it.
ARCHIVED_LOGS = """
SELECT *, CAST(timestamp AS DATE) AS log_date FROM staging_logs
WHERE CAST(timestamp AS DATE) < DATE '{cutoff}'
"""
