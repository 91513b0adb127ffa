-- uses: segment_publish, signal_trend
SELECT account_id, 'escalate' AS action_name, 1 AS priority, health_score
FROM current_scores WHERE escalated_cases >= 2
UNION ALL
SELECT account_id, 'business_review', 2, health_score FROM signal_trend WHERE score_change < 0
UNION ALL
SELECT account_id, 'propose_expansion', 3, health_score
FROM segment_publish WHERE segment = 'Upsell Ready'
UNION ALL
SELECT account_id, 'send_case_study', 4, health_score
FROM current_scores WHERE web_engagement >= 60 AND open_deals = 0
