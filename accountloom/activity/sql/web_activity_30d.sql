WITH views AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY user_email ORDER BY event_time, event_id) AS pause_us
    FROM (SELECT DISTINCT * FROM activity_events
          WHERE event_type = 'page_view' AND trim(user_email, ' ') <> ''
            AND event_time::DATE BETWEEN '2025-03-02' AND '2025-03-31')
)
SELECT user_email,
       any_value(company_domain ORDER BY event_time DESC, event_id DESC) AS company_domain,
       count(*) AS page_views_30d,
       count(*) FILTER (page_path LIKE '/product%') AS product_pages_viewed,
       count(*) FILTER (page_path LIKE '/demo%') AS demo_page_visits,
       coalesce(sum(pause_us) FILTER (pause_us <= 1800e6), 0) / 60e6
           / (1 + count(*) FILTER (pause_us > 1800e6)) AS avg_session_minutes,
       max(event_time)::DATE AS last_visit_date
FROM views GROUP BY user_email
