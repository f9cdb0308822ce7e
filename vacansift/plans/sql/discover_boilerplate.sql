-- uses: collapsed_cards
WITH site_titles AS (
    SELECT DISTINCT site_id, title_text, string_split(title_text, ' ') AS words
    FROM collapsed_cards WHERE title_text != ''
), phrases AS (
    SELECT site_id, array_to_string(words[start:start + more], ' ') AS phrase,
           count(DISTINCT title_text) AS titles
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS start FROM site_titles), range(4) AS sizes (more)
    WHERE start + more <= len(words) GROUP BY ALL
), sites AS (
    SELECT site_id, count(*) AS own, sum(count(*)) OVER () - count(*) AS rest FROM site_titles GROUP BY site_id
), compared AS (
    SELECT *, sum(titles) OVER (PARTITION BY phrase) - titles AS elsewhere FROM phrases JOIN sites USING (site_id)
)
SELECT site_id, phrase, titles, titles / own AS share, coalesce(elsewhere / nullif(rest, 0), 0) AS other_share
FROM compared WHERE titles >= 5 AND titles * 50 >= own AND titles * rest >= 20 * elsewhere * own
