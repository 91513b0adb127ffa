-- uses: account_hosts
WITH RECURSIVE edges AS (
    SELECT a.account_id AS here, b.account_id AS there
    FROM account_hosts a JOIN account_hosts b USING (host)
    UNION
    SELECT a.account_id, b.account_id FROM account_hosts a JOIN account_hosts b USING (name_key)
), reached AS (
    SELECT account_id, account_id AS here FROM crm_accounts
    UNION
    SELECT account_id, there FROM reached JOIN edges USING (here)
)
SELECT account_id, min(here) AS cluster_id, count(*) OVER (PARTITION BY min(here)) AS cluster_size
FROM reached GROUP BY account_id
