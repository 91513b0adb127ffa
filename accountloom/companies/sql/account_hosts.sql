-- Each account with the host of its website and the key of its name.
WITH bare AS (
    SELECT *, regexp_extract(
        regexp_replace(regexp_replace(lower(trim(website, ' ')), '^https?://', ''), '^www\.', ''),
        '^[^/:?#]*') AS address
    FROM crm_accounts
)
SELECT *, CASE WHEN contains(address, '.') THEN address END AS host,
       nullif(trim(regexp_replace(regexp_replace(
           ' ' || translate(lower(account_name), '.,', '  '), ' +', ' ', 'g'),
           '( inc| llc)* ?$', ''), ' '), '') AS name_key
FROM bare
