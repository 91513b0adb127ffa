-- uses: current_scores, firmographic_account_link
SELECT account_id, account_name, industry, health_score, band AS segment,
       funding_stage, employee_count,
       [trim(tag, ' ') FOR tag IN string_split(tech_stack_tags, ',') IF trim(tag, ' ') <> '']
           AS tech_tags,
       page_views, demo_visits, product_adoption, api_calls, last_login_date,
       open_cases, escalated_cases, open_deals, open_deal_amount
FROM current_scores JOIN firmographic_account_link USING (account_id)
