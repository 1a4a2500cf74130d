-- Each root event with totals over everything below it.
WITH RECURSIVE events AS (
    SELECT DISTINCT *, if(nesting_event_id < event_id, nesting_event_id, NULL) AS parent_id FROM perf_events
), tree AS (
    SELECT e.*, e.event_id AS root_id, 0 AS depth
    FROM events AS e
    ANTI JOIN events AS p ON p.instance = e.instance AND p.thread_id = e.thread_id AND p.event_id = e.parent_id
    UNION ALL
    SELECT e.*, p.root_id, p.depth + 1
    FROM events AS e
    JOIN tree AS p ON p.instance = e.instance AND p.thread_id = e.thread_id AND p.event_id = e.parent_id
)
SELECT instance, thread_id, root_id AS event_id, any_value(event_name) FILTER (depth = 0) AS event_name,
       bool_or(depth = 0 AND nesting_event_id IS NOT NULL) AS is_orphan, count(*) - 1 AS descendant_count,
       max(depth) AS max_depth, count(*) FILTER (depth > 0 AND event_name LIKE 'statement/%') AS nested_statements,
       coalesce(sum(try_cast(timer_wait AS BIGINT)) FILTER (depth > 0 AND event_name LIKE 'wait/%'), 0) / 1e12
           AS wait_sec
FROM tree
GROUP BY instance, thread_id, root_id
