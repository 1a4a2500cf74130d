-- For every start instant, the statements running then; and each hour's greatest such count.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%' AND timer_wait < 9223372036854775808
), runs AS (
    SELECT instance, started_at, started_at + to_microseconds(greatest(timer_wait::BIGINT // 1000000, 1)) AS ended_at
    FROM statements
    WHERE nesting_event_id IS NULL
), instants AS (
    SELECT instance, started_at AS moment, count(*) AS starts FROM runs GROUP BY ALL
), counted AS (
    SELECT instance, moment, starts, count(*) AS running
    FROM instants JOIN runs USING (instance)
    WHERE started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT instance, date_trunc('hour', moment) AS hour_start, sum(starts)::BIGINT AS started_count,
       max(running) AS peak_running, first(moment ORDER BY running DESC, moment) AS peak_at
FROM counted
GROUP BY ALL
