-- uses: identity_resolution_ruleset, newest_web, newest_product
SELECT unified_id,
       first(first_name ORDER BY modified_at DESC, contact_id)
           FILTER (trim(first_name, ' ') <> '') AS first_name,
       first(last_name ORDER BY modified_at DESC, contact_id)
           FILTER (trim(last_name, ' ') <> '') AS last_name,
       first(title ORDER BY modified_at DESC, contact_id)
           FILTER (trim(title, ' ') <> '') AS title,
       first(account_id ORDER BY modified_at DESC, contact_id)
           FILTER (trim(account_id, ' ') <> '') AS account_id,
       coalesce(
           first(c.email ORDER BY modified_at DESC, contact_id) FILTER (trim(c.email, ' ') <> ''),
           first(parties.email ORDER BY party_id) FILTER (source_name <> 'crm')) AS email,
       any_value(page_views_30d ORDER BY w.snapshot_date DESC, w.record_id DESC) AS page_views_30d,
       any_value(demo_page_visits ORDER BY w.snapshot_date DESC, w.record_id DESC)
           AS demo_page_visits,
       any_value(last_visit_date ORDER BY w.snapshot_date DESC, w.record_id DESC)
           AS last_visit_date,
       any_value(feature_adoption_score ORDER BY p.snapshot_date DESC, p.record_id DESC)
           AS feature_adoption_score,
       any_value(api_calls_30d ORDER BY p.snapshot_date DESC, p.record_id DESC) AS api_calls_30d,
       any_value(last_login_date ORDER BY p.snapshot_date DESC, p.record_id DESC)
           AS last_login_date,
       list_sort(list(DISTINCT source_name)) AS sources
FROM identity_resolution_ruleset JOIN parties USING (party_id)
LEFT JOIN crm_contacts c USING (contact_id)
LEFT JOIN newest_web w ON party_id = 'web:' || w.user_email
LEFT JOIN newest_product p ON party_id = 'product:' || p.user_email
GROUP BY unified_id
