-- uses: current_scores
SELECT account_id, account_name, industry,
       product_adoption, web_engagement, support_health, deal_momentum, health_score
FROM current_scores
