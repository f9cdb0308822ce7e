-- uses: dated_cards
WITH flags AS (
    SELECT site_id, CAST(make_timestamp(epoch_us(captured_at)) AS DATE) AS day,
           unnest(['title', 'date', 'business', 'location', 'salary', 'href']) AS field,
           unnest([title_text != '', posted_on IS NOT NULL, business_text != '',
                   NOT defaulted AND location != '', salary_text != '', href_text != '']) AS is_usable
    FROM (SELECT DISTINCT * FROM dated_cards)
), days AS (
    SELECT site_id, day, field, count(*) AS cards, count(*) FILTER (is_usable) AS usable FROM flags GROUP BY ALL
), compared AS (
    SELECT d.*, sum(w.usable) / sum(w.cards) AS baseline, sum(w.cards) AS week_cards
    FROM days d LEFT JOIN days w
        ON w.site_id = d.site_id AND w.field = d.field AND w.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
)
SELECT site_id, day, field, cards, usable, usable / cards AS rate, baseline,
       coalesce(cards >= 50 AND week_cards >= 50 AND rate < baseline / 2, false) AS alert
FROM compared
