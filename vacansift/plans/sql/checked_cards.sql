-- uses: dated_cards, resolved_hrefs, link_faults
-- Every card whose site has a profile, cleaned and judged.
WITH built AS (
    SELECT *,
           trim(replace(title_text, unwanted_text, '')) AS first_pass,
           trim(replace(regexp_replace(first_pass, ' +', ' ', 'g'), unwanted_text, '')) AS second_pass,
           CASE WHEN href IS NULL THEN 'no_link' WHEN job_link IS NULL THEN 'unresolvable_link' END AS link_error,
           CASE WHEN date IS NULL THEN 'no_date' ELSE link_error END AS broken
    FROM dated_cards
    JOIN site_profiles USING (site_id)
    LEFT JOIN resolved_hrefs USING (site_id, href)
    LEFT JOIN link_faults USING (job_link)
)
SELECT *,
       coalesce(broken, nullif(concat_ws(',',
           CASE WHEN coalesce(first_pass, '') = '' THEN 'missing_title' END,
           CASE WHEN date_error = 'missing_date' THEN date_error END,
           CASE WHEN coalesce(business_text, '') = '' THEN 'missing_business' END,
           CASE WHEN location = '' THEN 'missing_location' END,
           CASE WHEN job_link = '' THEN 'missing_job_link' END,
           CASE WHEN date_error = 'invalid_date' THEN date_error END,
           CASE WHEN fault IS NOT NULL THEN 'invalid_link' END), '')) AS errors,
       CASE WHEN broken IS NOT NULL THEN 'extract' WHEN errors IS NOT NULL THEN 'validate' END AS stage
FROM built
