-- The deals that deal_win_model predicts, with their outcome where it is known.
SELECT opportunity_id,
       CASE stage_name WHEN 'Closed Won' THEN true WHEN 'Closed Lost' THEN false END AS won
FROM crm_opportunities
WHERE won IS NULL OR close_date IS NULL OR close_date >= '2025-02-01'
