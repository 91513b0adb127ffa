-- The newest vendor row of each normalised domain, with the key of its name.
SELECT * REPLACE (lower(trim(domain, ' ')) AS domain),
       nullif(trim(regexp_replace(regexp_replace(
           ' ' || translate(lower(company_name), '.,', '  '), ' +', ' ', 'g'),
           '( inc| llc)* ?$', ''), ' '), '') AS name_key
FROM firmographic_enrichment
WHERE trim(domain, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY lower(trim(domain, ' ')) ORDER BY snapshot_date DESC, record_id DESC) = 1
