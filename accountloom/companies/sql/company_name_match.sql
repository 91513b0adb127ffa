-- uses: account_hosts, vendor_companies
SELECT account_id, domain, name_key, coalesce(domain = host, false) AS same_domain
FROM account_hosts JOIN vendor_companies USING (name_key)
