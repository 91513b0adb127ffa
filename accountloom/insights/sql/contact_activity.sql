-- uses: newest_web, newest_product
SELECT contact_id, account_id, email,
       w.record_id IS NOT NULL AS in_web, p.record_id IS NOT NULL AS in_product,
       page_views_30d, demo_page_visits, last_visit_date,
       feature_adoption_score, api_calls_30d, last_login_date
FROM crm_contacts
LEFT JOIN newest_web w ON w.user_email = email
LEFT JOIN newest_product p ON p.user_email = email
