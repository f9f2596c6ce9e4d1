WITH shared AS (
    SELECT _id, list_filter([
        if(s.id IS DISTINCT FROM t.id, 'id', NULL),
        if(s.provider_id IS DISTINCT FROM t.provider_id, 'provider_id', NULL),
        if(s.title IS DISTINCT FROM t.title, 'title', NULL),
        if(s.description IS DISTINCT FROM t.description, 'description', NULL),
        if(s.updated_at IS DISTINCT FROM t.updated_at, 'updated_at', NULL),
        if(s.meta IS DISTINCT FROM t.meta, 'meta', NULL),
        if(s.bus IS DISTINCT FROM t.bus, 'bus', NULL),
        if(s.tech_histo IS DISTINCT FROM t.tech_histo, 'tech_histo', NULL)
    ], lambda name: name IS NOT NULL) AS differing_fields
    FROM sale_docs s JOIN target_docs t USING (_id)
)
SELECT _id, if(len(differing_fields) = 0, 'equal', 'different') AS status, differing_fields
FROM shared
UNION ALL SELECT _id, 'missing', [] FROM sale_docs ANTI JOIN target_docs USING (_id)
UNION ALL SELECT _id, 'extra', [] FROM target_docs ANTI JOIN sale_docs USING (_id)
