-- Daily increases of two counters that start again with the server.
WITH readings AS (
    SELECT instance, scrape_ts, lower(variable_name) AS variable, max(variable_value::BIGINT) AS value
    FROM global_status
    WHERE variable IN ('slow_queries', 'questions') AND regexp_full_match(variable_value, '[0-9]{1,18}')
    GROUP BY ALL
), changes AS (
    SELECT *, value - lag(value, 1, value) OVER (PARTITION BY instance, variable ORDER BY scrape_ts) AS change
    FROM readings
)
SELECT instance, scrape_ts::DATE AS scrape_date,
       sum(if(variable = 'slow_queries', if(change < 0, value, change), 0))::BIGINT AS slow_queries,
       sum(if(variable = 'questions', if(change < 0, value, change), 0))::BIGINT AS questions,
       count(*) FILTER (variable = 'questions' AND change < 0) AS restarts,
       slow_queries / nullif(questions, 0) AS slow_share
FROM changes
GROUP BY instance, scrape_date
