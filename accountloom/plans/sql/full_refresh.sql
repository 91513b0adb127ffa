-- uses: stream_score_refresh, firmographic_account_link
WITH teams AS (
    SELECT account_id, count(contact_id) AS contacts,
           count(DISTINCT CASE WHEN trim(email, ' ') <> '' THEN 'email ' || email
                               ELSE 'contact ' || contact_id END) AS people,
           max(demo_page_visits) AS most_demo_visits
    FROM crm_accounts LEFT JOIN contact_profile_upsert USING (account_id)
    LEFT JOIN newest_web ON user_email = email
    GROUP BY account_id
)
SELECT account_id, contacts, people, linked AS firmographic_linked, s.health_score,
       CASE WHEN s.health_score < 40 THEN 'At Risk' WHEN s.health_score < 75 THEN 'Healthy'
            WHEN t.most_demo_visits > 0 AND open_deals > 0 THEN 'Upsell Ready' END AS segment,
       open_deal_amount
FROM teams t JOIN stream_score_refresh s USING (account_id)
JOIN firmographic_account_link USING (account_id) JOIN current_scores USING (account_id)
