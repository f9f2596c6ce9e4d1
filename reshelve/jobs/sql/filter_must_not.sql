WITH states AS (
    SELECT _id, list_contains(regexp_extract_all(lower(unit.active), '[\p{L}\p{N}_]+'), 'published')
        AS is_published
    FROM (SELECT _id, unnest(bus) AS unit FROM sale_docs)
    WHERE unit IS NOT NULL
)
SELECT * FROM sale_docs
WHERE meta.tag IS DISTINCT FROM 'beach' AND _id NOT IN (SELECT _id FROM states WHERE is_published)
