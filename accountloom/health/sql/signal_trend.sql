-- uses: current_scores
SELECT account_id, n.health_score, n.health_score - b.health_score AS score_change,
       CASE WHEN n.mean_adoption IS NOT NULL AND b.mean_adoption IS NOT NULL
            THEN n.product_adoption - b.product_adoption END AS adoption_change,
       CASE WHEN b.web_users > 0 THEN n.web_engagement - b.web_engagement END AS web_change,
       n.reported_users::BIGINT - b.reported_users AS user_change
FROM current_scores n JOIN dated_scores b USING (account_id)
WHERE b.score_date = DATE '2025-03-01'
