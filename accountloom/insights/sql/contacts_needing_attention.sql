-- uses: account_health_score, newest_product
SELECT contact_id, c.account_id, health_score,
       (DATE '2025-03-31' - last_login_date)::INT AS days_idle,
       count(case_id) AS escalated_cases,
       (DATE '2025-03-31' - min(created_at)::DATE)::INT AS oldest_case_days
FROM crm_contacts c JOIN account_health_score USING (account_id)
LEFT JOIN newest_product ON user_email = email
LEFT JOIN (SELECT * FROM crm_cases WHERE status = 'Escalated') USING (contact_id)
WHERE health_score < 40
GROUP BY contact_id, c.account_id, health_score, last_login_date
HAVING days_idle > 14 OR escalated_cases > 0
