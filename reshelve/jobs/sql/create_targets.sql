WITH created AS (
    SELECT to_index, plan_id, index_settings, mappings
    FROM migration_plans JOIN index_catalog ON index_name = from_index
    WHERE from_index != '' AND to_index != ''
      AND to_index NOT IN (SELECT index_name FROM index_catalog)
    QUALIFY plan_id = min(plan_id) OVER (PARTITION BY to_index)
)
SELECT p.plan_id, p.to_index,
       CASE WHEN coalesce(p.from_index, '') = '' OR coalesce(p.to_index, '') = '' THEN 'invalid'
            WHEN listed.index_name IS NOT NULL OR c.plan_id < p.plan_id THEN 'exists'
            WHEN c.plan_id IS NULL THEN 'no_source'
            ELSE 'created' END AS outcome,
       coalesce(listed.index_settings, c.index_settings) AS index_settings,
       coalesce(listed.mappings, c.mappings) AS mappings
FROM migration_plans p
LEFT JOIN index_catalog listed ON listed.index_name = p.to_index
LEFT JOIN created c ON c.to_index = p.to_index AND c.plan_id <= p.plan_id
