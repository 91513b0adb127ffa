-- uses: at_risk_ranking, next_best_action, most_active_contact
WITH facts AS (
    SELECT account_id, risk_rank, account_name, s.health_score, days_idle, s.escalated_cases,
           product_adoption, product_adoption - adoption_change AS earlier_adoption,
           web_engagement, web_engagement - web_change AS earlier_web, email, title,
           coalesce((SELECT arg_min(action_name, priority) FROM next_best_action a
                     WHERE a.account_id = s.account_id), 'none') AS next_step
    FROM at_risk_ranking JOIN current_scores s USING (account_id)
    JOIN signal_trend USING (account_id) LEFT JOIN most_active_contact USING (account_id)
)
SELECT account_id, risk_rank::BIGINT AS risk_rank,
       concat_ws(chr(10),
           format('{}. {}: health score {}/100', risk_rank, account_name, health_score),
           format('Adoption: {} to {} in 30 days', earlier_adoption, product_adoption),
           format('Web Engagement: {} to {} in 30 days', earlier_web, web_engagement),
           format('Urgency: {} days since the last login, {} escalated cases',
                  days_idle, escalated_cases),
           'Next Step: ' || next_step,
           format('Contact: {} ({})', email, title)) AS context_text
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'unknown') AS "\0" FROM facts)
