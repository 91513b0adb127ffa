-- uses: dated_scores
SELECT account_id, score_date,
       product_adoption, web_engagement, support_health, deal_momentum, health_score,
       health_score - lag(health_score) OVER (PARTITION BY account_id ORDER BY score_date)
           AS score_change
FROM dated_scores WHERE score_date <= DATE '2025-03-31'
