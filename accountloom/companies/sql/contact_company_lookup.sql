-- uses: newest_product
WITH users AS (
    SELECT *, lower(trim(company_domain, ' ')) AS domain FROM newest_product
), ids AS (
    SELECT domain, account_id_external FROM users WHERE trim(account_id_external, ' ') <> ''
    GROUP BY domain, account_id_external
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, account_id_external) = 1
), health AS (
    SELECT domain, true AS has_rows, avg(feature_adoption_score) AS adoption
    FROM users GROUP BY domain
), people AS (
    SELECT contact_id, lower(trim(string_split(email, '@')[-1], ' ')) AS domain
    FROM crm_contacts WHERE contains(email, '@') AND domain <> ''
)
SELECT contact_id, domain, has_rows IS NOT NULL AS known,
       coalesce(account_id_external, 'EXT-NEW-' || domain) AS external_id,
       coalesce(adoption >= 60, true) AS healthy
FROM people LEFT JOIN ids USING (domain) LEFT JOIN health USING (domain)
