SELECT opportunity_id, stage_name,
       CASE stage_name WHEN 'Prospecting' THEN 10 WHEN 'Qualification' THEN 20
            WHEN 'Needs Analysis' THEN 30 WHEN 'Value Proposition' THEN 50
            WHEN 'Proposal/Price Quote' THEN 65 WHEN 'Negotiation/Review' THEN 80
            WHEN 'Closed Won' THEN 100 WHEN 'Closed Lost' THEN 0 ELSE 50 END AS stage_probability,
       amount::DOUBLE * stage_probability / 100 AS weighted_amount,
       probability IS NOT NULL AND probability <> stage_probability AS overridden
FROM crm_opportunities
