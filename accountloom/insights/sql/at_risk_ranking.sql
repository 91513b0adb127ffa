-- uses: signal_trend
SELECT account_id,
       row_number() OVER (ORDER BY escalated_cases DESC, last_login_date NULLS LAST,
                                   s.health_score, account_id) AS risk_rank,
       s.health_score, escalated_cases,
       (DATE '2025-03-31' - last_login_date)::INT AS days_idle,
       coalesce(adoption_change < 0, false) AS adoption_falling,
       coalesce(days_idle > 14, false) AS login_stale,
       escalated_cases > 0 AS has_escalation,
       coalesce(web_change < 0, false) AS web_falling
FROM current_scores s JOIN signal_trend USING (account_id)
WHERE s.health_score < 40
