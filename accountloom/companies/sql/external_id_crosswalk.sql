-- uses: newest_product
SELECT account_id_external, account_id, count(DISTINCT email) AS people,
       row_number() OVER (PARTITION BY account_id_external ORDER BY people DESC, account_id) = 1
           AS is_primary
FROM newest_product JOIN crm_contacts ON email = user_email JOIN crm_accounts USING (account_id)
WHERE trim(account_id_external, ' ') <> ''
GROUP BY account_id_external, account_id
