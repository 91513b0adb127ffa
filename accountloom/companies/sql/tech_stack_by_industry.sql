-- uses: firmographic_account_link
WITH linked_accounts AS (
    SELECT account_id, coalesce(industry, 'Unknown') AS sector, tech_stack_tags,
           count(*) OVER (PARTITION BY sector) AS peers
    FROM crm_accounts JOIN firmographic_account_link USING (account_id) WHERE linked
), tags AS (
    SELECT *, lower(trim(unnest(string_split(tech_stack_tags, ',')), ' ')) AS tag
    FROM linked_accounts
)
SELECT sector AS industry, tag, count(DISTINCT account_id) AS accounts,
       accounts / peers AS account_share
FROM tags WHERE tag <> '' GROUP BY sector, tag, peers
