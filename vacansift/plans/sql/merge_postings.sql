-- uses: compact_store, ingest_cards
WITH target AS (
    SELECT *, struct_pack(title, date, business, location, salary, logo, source, country) AS fields
    FROM compact_store
), updates AS (
    SELECT *, struct_pack(title, date, business, location, salary, logo, source, country) AS fields
    FROM ingest_cards
), paired AS (
    SELECT job_link, review_note, doc_id, greatest(t.captured_at, u.captured_at) AS captured_at,
           CASE WHEN u.captured_at IS NULL THEN 'untouched'
                WHEN t.captured_at IS NULL THEN 'inserted'
                WHEN u.captured_at < t.captured_at THEN 'outdated'
                WHEN u.fields IS DISTINCT FROM t.fields THEN 'changed'
                ELSE 'refreshed' END AS action,
           CASE WHEN action IN ('untouched', 'outdated') THEN t.fields ELSE u.fields END AS winner
    FROM target t FULL JOIN updates u USING (job_link)
)
SELECT job_link, winner.*, captured_at, review_note, doc_id, action FROM paired
