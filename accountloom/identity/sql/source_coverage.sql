WITH flags AS (
    SELECT coalesce(trim(email, ' ') <> ''
               AND email IN (SELECT user_email FROM web_analytics), false) AS w,
           coalesce(trim(email, ' ') <> ''
               AND email IN (SELECT user_email FROM product_usage), false) AS p
    FROM crm_contacts
), counts AS (
    SELECT count(*) AS everyone,
           unnest(['web', 'product', 'both', 'web_only', 'product_only', 'neither']) AS coverage,
           unnest([count(*) FILTER (w), count(*) FILTER (p), count(*) FILTER (w AND p),
                   count(*) FILTER (w AND NOT p), count(*) FILTER (p AND NOT w),
                   count(*) FILTER (NOT w AND NOT p)]) AS contacts
    FROM flags
)
SELECT coverage, contacts, everyone - contacts AS other_contacts,
       CASE WHEN everyone = 0 THEN 0 ELSE 100 * contacts // everyone END::INT AS pct
FROM counts
