-- Compares each unmatched account with every company of similar length. DuckDB measures edit
-- distance in bytes, so each character that occurs is first given a one-byte stand-in.
-- uses: account_hosts, vendor_companies
WITH names AS (
    SELECT name_key FROM account_hosts UNION SELECT name_key FROM vendor_companies
), alphabet AS (
    SELECT letter, chr(row_number() OVER (ORDER BY letter)::INT) AS stand_in
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name_key, '(?s).')) AS letter FROM names)
), coded AS (
    SELECT name_key, translate(
        name_key,
        (SELECT string_agg(letter, '' ORDER BY letter) FROM alphabet),
        (SELECT string_agg(stand_in, '' ORDER BY letter) FROM alphabet)) AS code
    FROM names
), unmatched AS (
    SELECT account_id, code
    FROM account_hosts ANTI JOIN vendor_companies USING (name_key) JOIN coded USING (name_key)
), closest AS (
    SELECT account_id, domain, company_name, levenshtein(u.code, v.code)::INT AS distance
    FROM unmatched u
    JOIN (SELECT * FROM vendor_companies JOIN coded USING (name_key)) v
      ON length(v.code) BETWEEN length(u.code) - 2 AND length(u.code) + 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY distance, domain) = 1
)
SELECT account_id, domain, company_name, distance
FROM unmatched LEFT JOIN closest USING (account_id)
