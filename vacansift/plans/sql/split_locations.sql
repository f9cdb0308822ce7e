-- uses: folded_documents
SELECT doc_id,
       CASE WHEN coalesce(place, '') IN ('', 'Not specified') THEN 'unspecified'
            WHEN regexp_full_match(place, '.+\([A-Z]{2}\)') THEN 'town_region' ELSE 'other' END AS kind,
       CASE kind WHEN 'town_region' THEN trim(place[:-5]) WHEN 'other' THEN place END AS town,
       CASE kind WHEN 'town_region' THEN place[-3:-2] END AS region
FROM folded_documents
