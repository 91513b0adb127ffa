SELECT event_time::DATE AS event_date, channel, count(*) AS event_count,
       count(DISTINCT user_email) FILTER (trim(user_email, ' ') <> '') AS people,
       coalesce(sum(api_calls), 0)::BIGINT AS api_calls
FROM (SELECT DISTINCT * FROM activity_events) GROUP BY event_date, channel
