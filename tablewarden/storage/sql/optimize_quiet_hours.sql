-- The hour with the fewest events on each table worth rebuilding, then on its server.
WITH latest AS (
    SELECT * FROM table_catalog QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance)
), hours AS (
    SELECT instance, table_schema, table_name, unnest(range(24))::INT AS quiet_hour
    FROM (SELECT *, data_length::HUGEINT + index_length AS total, data_free::HUGEINT AS free FROM latest)
    WHERE table_type = 'BASE TABLE' AND engine = 'InnoDB'
      AND total >= 256 << 20 AND free >= 32 << 20 AND free * 10 >= total
), events AS (
    SELECT DISTINCT * FROM perf_events
), counted AS (
    SELECT hours.*,
           count(*) FILTER (object_schema = table_schema AND object_name = table_name) AS table_events,
           count(event_id) AS server_events
    FROM hours LEFT JOIN events ON events.instance = hours.instance AND hour(started_at) = quiet_hour
    GROUP BY ALL
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY instance, table_schema, table_name
                           ORDER BY table_events, server_events, quiet_hour) = 1
