-- uses: current_scores
SELECT account_id, product_users, mean_adoption, product_adoption,
       web_users, mean_page_views, mean_demo_visits, web_engagement,
       open_cases, escalated_cases, support_health,
       open_deals, mean_open_probability, deal_momentum, health_score, band AS segment
FROM current_scores
