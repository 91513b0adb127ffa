-- The true counts behind the estimates of domain_reach_approx.
SELECT domain, coalesce(month, 'all') AS period, count(DISTINCT email) AS people,
       max(event_time)::DATE AS last_event_date
FROM (SELECT lower(trim(company_domain, ' ')) AS domain, lower(trim(user_email, ' ')) AS email,
             strftime(event_time, '%Y-%m') AS month, event_time
      FROM activity_events)
WHERE domain <> '' AND email <> ''
GROUP BY GROUPING SETS ((domain, month), (domain))
