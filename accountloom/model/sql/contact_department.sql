SELECT contact_id, title, standard AS department,
       c.department IS DISTINCT FROM standard AS differs
FROM (SELECT *, CASE
          WHEN title IN ('CTO', 'VP of Engineering', 'Solutions Architect') THEN 'Engineering'
          WHEN title IN ('Head of Data', 'Director of Analytics', 'Data Engineer',
                         'Chief Data Officer') THEN 'Data'
          WHEN title = 'VP of Sales' THEN 'Sales'
          WHEN title = 'Head of Customer Success' THEN 'Customer Success'
          WHEN title = 'Director of Product' THEN 'Product'
          WHEN title = 'IT Director' THEN 'IT'
          ELSE 'General' END AS standard
      FROM crm_contacts) c
