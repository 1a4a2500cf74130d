-- What each collection profile keeps of each server's day.
WITH tested AS (
    SELECT *, regexp_matches(event_name, '^(statement/|wait/synch/|wait/lock/metadata)')
              OR (profile = 'incident' AND event_name LIKE 'stage/%') AS is_kept
    FROM (SELECT *, unnest(['baseline', 'incident', 'rollback']) AS profile FROM (SELECT DISTINCT * FROM perf_events))
)
SELECT instance, started_at::DATE AS event_date, profile, count(*) FILTER (is_kept) AS kept_events,
       count(*) FILTER (NOT is_kept) AS dropped_events, count(DISTINCT thread_id) FILTER (is_kept) AS kept_threads
FROM tested
GROUP BY ALL
