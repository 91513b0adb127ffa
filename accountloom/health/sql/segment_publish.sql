-- uses: current_scores
SELECT account_id, band AS segment, health_score
FROM current_scores
WHERE health_score < 75 OR (most_demo_visits > 0 AND open_deals > 0)
