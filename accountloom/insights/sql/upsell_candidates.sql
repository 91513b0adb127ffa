-- uses: segment_publish, signal_trend
WITH evidence AS (
    SELECT account_id, s.health_score, demo_visits, product_adoption >= 75 AS high_adoption,
           EXISTS (SELECT 1 FROM crm_opportunities o WHERE o.account_id = s.account_id
                   AND stage_name IN ('Proposal/Price Quote', 'Negotiation/Review')) AS late_stage,
           coalesce(user_change > 0, false) AS users_growing
    FROM current_scores s
    JOIN segment_publish USING (account_id) JOIN signal_trend USING (account_id)
    WHERE segment = 'Upsell Ready'
)
SELECT account_id,
       row_number() OVER (ORDER BY high_adoption::INT + late_stage::INT + users_growing::INT DESC,
                                   health_score DESC, account_id) AS upsell_rank,
       * EXCLUDE (account_id)
FROM evidence
