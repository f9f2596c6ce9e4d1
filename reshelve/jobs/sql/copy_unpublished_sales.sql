WITH states AS (
    SELECT _id, list_contains(regexp_extract_all(lower(unit.active), '[\p{L}\p{N}_]+'), 'published')
        AS is_published
    FROM (SELECT _id, unnest(bus) AS unit FROM sale_docs)
    WHERE unit IS NOT NULL
), copied AS (
    SELECT * FROM sale_docs WHERE _id IN (SELECT _id FROM states WHERE is_published IS NOT TRUE)
)
SELECT * FROM copied
UNION ALL BY NAME
SELECT * FROM target_docs ANTI JOIN copied USING (_id)
