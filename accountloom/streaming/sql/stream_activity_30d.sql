WITH days AS (
    SELECT user_email, event_time::DATE AS activity_date,
           count(*) FILTER (event_type = 'page_view') AS page_views,
           count(*) FILTER (event_type = 'page_view' AND page_path LIKE '/demo%') AS demo_visits,
           coalesce(sum(api_calls) FILTER (event_type = 'api_call'), 0)::BIGINT AS api_calls
    FROM (SELECT DISTINCT * FROM activity_events WHERE trim(user_email, ' ') <> '')
    GROUP BY user_email, activity_date
)
SELECT *, (sum(page_views) OVER last_30)::BIGINT AS page_views_30d,
       (sum(demo_visits) OVER last_30)::BIGINT AS demo_visits_30d,
       (sum(api_calls) OVER last_30)::BIGINT AS api_calls_30d
FROM days
WINDOW last_30 AS (PARTITION BY user_email ORDER BY activity_date
                   RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
