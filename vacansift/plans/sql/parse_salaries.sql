-- uses: folded_documents
WITH found AS (
    SELECT doc_id, salary_key, regexp_extract(
        salary_key,
        '\$(\d+(?:,\d{3})*(?:\.\d+)?)(?: to \$(\d+(?:,\d{3})*(?:\.\d+)?))? '
            || '(hourly|daily|weekly|biweekly|monthly|annually)',
        ['one', 'two', 'period']) AS part
    FROM folded_documents
), amounts AS (
    SELECT doc_id, salary_key, nullif(part.period, '') AS period,
           TRY_CAST(replace(part.one, ',', '') AS DOUBLE) AS one, TRY_CAST(replace(part.two, ',', '') AS DOUBLE) AS two
    FROM found
)
SELECT doc_id,
       CASE WHEN period IS NOT NULL THEN 'parsed' WHEN salary_key != '' THEN 'unparsed' ELSE 'absent' END AS status,
       least(one, two) AS low, greatest(one, two) AS high, period,
       (low + high) / 2 * CASE period WHEN 'hourly' THEN 2080 WHEN 'daily' THEN 260 WHEN 'weekly' THEN 52
                                      WHEN 'biweekly' THEN 26 WHEN 'monthly' THEN 12 ELSE 1 END AS annual
FROM amounts
