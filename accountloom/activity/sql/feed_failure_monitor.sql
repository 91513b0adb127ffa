WITH calendar AS (
    SELECT channel, DATE '2025-01-01' + unnest(range(90))::INT AS arrival_date
    FROM (SELECT DISTINCT channel FROM activity_events)
), days AS (
    SELECT c.channel, arrival_date, count(DISTINCT event_id) AS event_count,
           count(event_id) - event_count AS redelivered,
           count(DISTINCT event_id) FILTER (received_at > event_time + INTERVAL 1 HOUR)
               AS late_events
    FROM calendar c
    LEFT JOIN activity_events e ON e.channel = c.channel AND received_at::DATE = arrival_date
    GROUP BY c.channel, arrival_date
)
SELECT *, CASE WHEN event_count = 0 THEN 'down'
               WHEN arrival_date >= '2025-01-08' AND event_count < avg(event_count) OVER (
                   PARTITION BY channel ORDER BY arrival_date
                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 2 THEN 'low'
               ELSE 'ok' END AS feed_state
FROM days
