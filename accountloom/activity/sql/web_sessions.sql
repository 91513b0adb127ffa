WITH views AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM activity_events
          WHERE event_type = 'page_view' AND trim(user_email, ' ') <> '')
    WINDOW in_order AS (PARTITION BY user_email ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY user_email ORDER BY event_time, event_id) AS session_no
    FROM views
)
SELECT user_email, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS page_views, first(page_path ORDER BY event_time, event_id) AS entry_page,
       count(*) FILTER (page_path LIKE '/demo%') > 0 AS saw_demo
FROM numbered GROUP BY user_email, session_no
