-- uses: identity_resolution_ruleset
SELECT unified_id, count(*) AS parties, count(contact_id) AS contacts,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT nullif(lower(trim(first_name, ' ')), '')) AS first_names,
       count(DISTINCT nullif(lower(trim(last_name, ' ')), '')) AS last_names,
       first_names > 1 AND last_names > 1 AS suspect
FROM identity_resolution_ruleset LEFT JOIN crm_contacts ON party_id = 'crm:' || contact_id
GROUP BY unified_id HAVING contacts >= 2
