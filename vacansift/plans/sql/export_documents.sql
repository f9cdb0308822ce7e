-- uses: compact_store
SELECT job_link, title, CAST(date AS VARCHAR) AS date, business, location, salary, logo, source, country,
       CAST(8 - list_count([title, CAST(date AS VARCHAR), business, location, salary, logo, source, country])
            AS INT) AS null_fields
FROM compact_store
