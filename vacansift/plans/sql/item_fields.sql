-- Each distinct queued item with a profile: its fields, and the JSON type of the last value of each key.
WITH items AS (
    SELECT DISTINCT item_id, site_id, captured_at, unwanted_text,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM queued_items JOIN site_profiles USING (site_id)
), entries AS (
    SELECT item_id, key, arg_max(type, id) AS type,
           arg_max_null(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END, id) AS text
    FROM items, json_each(object)
    GROUP BY item_id, key
), objects AS (
    SELECT item_id, map_from_entries(list((key, type))) AS types, map_from_entries(list((key, text))) AS texts
    FROM entries GROUP BY item_id
)
SELECT items.* EXCLUDE (object), object IS NOT NULL AS is_object, types,
       texts['title'] AS title, texts['date'] AS date, texts['business'] AS business,
       texts['location'] AS location, texts['salary'] AS salary, texts['job_link'] AS job_link,
       texts['logo'] AS logo, texts['source'] AS source, texts['country'] AS country
FROM items LEFT JOIN objects USING (item_id)
