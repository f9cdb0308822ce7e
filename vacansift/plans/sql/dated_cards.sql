-- uses: collapsed_cards
-- Every card with the day that its date names, or the reason why it names none.
WITH parts AS (
    SELECT *, regexp_extract(date_text, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', ['m', 'd', 'y']) AS part
    FROM collapsed_cards
)
SELECT * EXCLUDE (part),
       TRY_CAST(nullif(part.y, '0000') || '-' || list_position(
           ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
            'october', 'november', 'december'], lower(part.m)) || '-' || part.d AS DATE) AS posted_on,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN date_text = '' THEN 'missing_date'
            WHEN posted_on IS NULL THEN 'invalid_date' END AS date_error
FROM parts
