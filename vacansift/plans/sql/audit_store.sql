-- uses: link_faults
WITH audited AS (
    SELECT doc_id, job_link, concat_ws(',',
        CASE WHEN coalesce(title, '') = '' THEN 'missing_title' END,
        CASE WHEN date IS NULL THEN 'missing_date' END,
        CASE WHEN coalesce(business, '') = '' THEN 'missing_business' END,
        CASE WHEN coalesce(location, '') = '' THEN 'missing_location' END,
        CASE WHEN job_link = '' THEN 'missing_job_link' END,
        CASE WHEN fault IS NOT NULL THEN 'invalid_link' END,
        CASE WHEN list_bool_or([text != trim(regexp_replace(text, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
                                FOR text IN [title, business, salary]]) THEN 'untidy_text' END,
        CASE WHEN date > CAST(make_timestamp(epoch_us(captured_at)) AS DATE) THEN 'future_date' END,
        CASE WHEN count(*) OVER (PARTITION BY job_link) > 1 THEN 'duplicate_link' END) AS findings
    FROM stored_postings LEFT JOIN link_faults USING (job_link)
)
SELECT * FROM audited WHERE findings != ''
