-- uses: account_hosts
SELECT DISTINCT case_id, event_id, account_id, user_email, event_time
FROM crm_cases JOIN account_hosts USING (account_id)
JOIN activity_events ON lower(trim(company_domain, ' ')) = host
WHERE status = 'Escalated' AND event_type = 'page_view' AND page_path LIKE '/compare%'
  AND event_time BETWEEN created_at - INTERVAL 168 HOURS AND created_at + INTERVAL 168 HOURS
