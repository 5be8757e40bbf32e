"""DuckDB SQL equivalents of the `live` queries."""

from triagelake.queries.common_sql import VALID_EVENTS, as_timestamp, rag, trimmed
from triagelake.queries.dashboard_sql import MONTHLY_RANKING

_UTC_ARRIVAL = "timezone('UTC', arrival_time)"

_MESSAGES = f"""(
SELECT message_id, enqueued_at, body, (doc ->> 'event_id') AS event_id, (doc ->> 'arrival_time') AS arrival_time,
    (doc ->> 'org_code') AS org_code, (doc ->> 'org_name') AS org_name,
    TRY_CAST(doc ->> 'attendance_type' AS INT) AS attendance_type, (doc ->> 'age_band') AS age_band,
    (doc ->> 'gender') AS gender, (doc ->> 'disposition') AS disposition,
    CASE WHEN coalesce({trimmed("body")}, '') = '' THEN 'empty_body'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN json_type(doc, 'attendance_type') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
        WHEN json_type(doc, 'attendance_type') <> 'NULL' AND attendance_type IS NULL THEN 'wrong_type' END AS refusal
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ae_event_messages))"""

BRONZE_EVENTS = f"SELECT * EXCLUDE (enqueued_at, body, refusal) FROM {_MESSAGES} WHERE refusal IS NULL"

QUARANTINED_MESSAGES = f"""
SELECT message_id, enqueued_at,
    CASE WHEN refusal IS NOT NULL THEN refusal WHEN event_id IS NULL THEN 'no_event_id'
        WHEN {as_timestamp("arrival_time")} IS NULL THEN 'bad_arrival_time' END AS reason,
    body
FROM {_MESSAGES} WHERE reason IS NOT NULL"""

REFRESH = f"""
WITH bronze AS (
    SELECT event_id, event_id IS NOT NULL AND {as_timestamp("arrival_time")} IS NOT NULL AS usable
    FROM (SELECT * FROM ae_events_stream UNION ALL BY NAME {BRONZE_EVENTS}))
SELECT 'bronze_events' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'rejected_messages', count(refusal) FROM {_MESSAGES}
UNION ALL SELECT 'rejected_events', count(*) FROM bronze WHERE NOT usable
UNION ALL SELECT 'silver_events', count(DISTINCT event_id) FROM bronze WHERE usable
UNION ALL SELECT 'live_ae_events', count(DISTINCT event_id) FROM bronze WHERE usable"""

SNAPSHOT = f"""
SELECT DISTINCT ON (event_id) * FROM {VALID_EVENTS}
ORDER BY event_id, ingested_at, arrival_time, org_code NULLS FIRST, org_name NULLS FIRST, attendance_type NULLS FIRST,
    age_band NULLS FIRST, gender NULLS FIRST, disposition NULLS FIRST"""

FRESHNESS = f"""
SELECT max(arrival_time) AS latest_arrival_time, max(ingested_at) AS latest_ingested_at, count(*) AS events
FROM ({SNAPSHOT})"""

RECENT_EVENTS = f"""
SELECT (row_number() OVER (ORDER BY arrival_time DESC, event_id))::INT AS position, * EXCLUDE (ingested_at)
FROM ({SNAPSHOT}) ORDER BY 1 LIMIT 100"""

DISPOSITION_COUNTS = f"""
SELECT disposition, count(*) AS events, count(*) / sum(count(*)) OVER () AS share FROM ({SNAPSHOT}) GROUP BY 1"""

ATTENDANCE_TYPE_COUNTS = f"""
SELECT attendance_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share FROM ({SNAPSHOT}) GROUP BY 1"""

INCIDENT_SLICE = f"""
SELECT * EXCLUDE (ingested_at) FROM ({SNAPSHOT})
WHERE org_name = 'Orrenvale Urgent Care Group' AND disposition IN ('Admitted', 'Left before treatment')"""

DEMAND_BY_HOUR = f"""
SELECT *, events / sum(events) OVER (PARTITION BY age_band) AS share_of_band,
    weekday <= 5 AND arrival_hour BETWEEN 9 AND 16 AS office_hours
FROM (
    SELECT age_band, isodow({_UTC_ARRIVAL})::INT AS weekday, hour({_UTC_ARRIVAL})::INT AS arrival_hour,
        count(*) AS events
    FROM ({SNAPSHOT}) GROUP BY 1, 2, 3)"""

EVENTS_OVER_TIME = f"""
SELECT timezone('UTC', start) AS window_start, timezone('UTC', start + INTERVAL 1 HOUR) AS window_end,
    count(DISTINCT event_id) AS events
FROM (SELECT event_id, date_trunc('hour', {_UTC_ARRIVAL}) AS start FROM {VALID_EVENTS}) GROUP BY start"""

LEFT_BEFORE_RATES = f"""
SELECT *, left_before / events AS left_rate
FROM (
    SELECT org_code, timezone('UTC', time_bucket(INTERVAL 8 HOUR, {_UTC_ARRIVAL})) AS shift_start,
        count(DISTINCT event_id) AS events,
        count(DISTINCT event_id) FILTER (disposition = 'Left before treatment') AS left_before
    FROM {VALID_EVENTS} GROUP BY 1, 2)"""

LEFT_BEFORE_RISES = f"""
WITH rates AS ({LEFT_BEFORE_RATES})
SELECT this.*, earlier.left_rate AS previous_rate
FROM rates this JOIN rates earlier
    ON this.org_code = earlier.org_code AND this.shift_start = earlier.shift_start + INTERVAL 8 HOUR
WHERE this.left_before >= 2 AND this.left_before * earlier.events >= 2 * earlier.left_before * this.events"""

TRUST_BOARD = f"""
WITH activity AS (
    SELECT org_code, count(DISTINCT event_id) AS events, max(arrival_time) AS latest_arrival_time,
        (epoch_us(max(max(arrival_time)) OVER ()) - epoch_us(max(arrival_time))) // 60000000 AS silent_minutes
    FROM {VALID_EVENTS} WHERE org_code IS NOT NULL GROUP BY 1),
published AS (
    SELECT DISTINCT ON (org_code) org_code, report_date AS published_date, pct_within_4h, {rag("pct_within_4h")} AS rag
    FROM {MONTHLY_RANKING} WHERE pct_within_4h IS NOT NULL ORDER BY org_code, report_date DESC)
SELECT * FROM activity LEFT JOIN published USING (org_code)"""

EXACT_DAILY_EVENTS = f"""
SELECT {_UTC_ARRIVAL}::DATE AS arrival_date, disposition, count(*) AS deliveries, count(DISTINCT event_id) AS events
FROM {VALID_EVENTS} GROUP BY 1, 2"""
