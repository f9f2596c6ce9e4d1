WITH drifted AS (
    SELECT s, t,
        (s.id IS NULL AND t.id IS NOT NULL)
        OR (s.provider_id IS NULL AND t.provider_id IS NOT NULL)
        OR (s.title IS NULL AND t.title IS NOT NULL)
        OR (s.description IS NULL AND t.description IS NOT NULL)
        OR (s.updated_at IS NULL AND t.updated_at IS NOT NULL)
        OR (s.meta IS NULL AND t.meta IS NOT NULL)
        OR (s.bus IS NULL AND t.bus IS NOT NULL)
        OR (s.tech_histo IS NULL AND t.tech_histo IS NOT NULL)
        OR (s.meta.rank IS NULL AND t.meta.rank IS NOT NULL)
        OR (s.meta.tag IS NULL AND t.meta.tag IS NOT NULL) AS loses
    FROM sale_docs s JOIN target_docs t ON s._id = t._id
    WHERE s IS DISTINCT FROM t
)
SELECT if(loses, 'index', 'update') AS bulk_action, s._id AS _id,
       if(loses OR s.id IS DISTINCT FROM t.id, s.id, NULL) AS id,
       if(loses OR s.provider_id IS DISTINCT FROM t.provider_id, s.provider_id, NULL)
           AS provider_id,
       if(loses OR s.title IS DISTINCT FROM t.title, s.title, NULL) AS title,
       if(loses OR s.description IS DISTINCT FROM t.description, s.description, NULL)
           AS description,
       if(loses OR s.updated_at IS DISTINCT FROM t.updated_at, s.updated_at, NULL) AS updated_at,
       if(loses OR s.meta IS DISTINCT FROM t.meta, s.meta, NULL) AS meta,
       if(loses OR s.bus IS DISTINCT FROM t.bus, s.bus, NULL) AS bus,
       if(loses OR s.tech_histo IS DISTINCT FROM t.tech_histo, s.tech_histo, NULL) AS tech_histo
FROM drifted
UNION ALL BY NAME
SELECT 'create' AS bulk_action, * FROM sale_docs ANTI JOIN target_docs USING (_id)
UNION ALL BY NAME
SELECT 'delete' AS bulk_action, _id FROM target_docs ANTI JOIN sale_docs USING (_id)
