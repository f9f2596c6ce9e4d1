WITH switches AS (
    SELECT * FROM migration_plans
    WHERE alias_name != '' AND from_index != ''
      AND to_index IN (SELECT index_name FROM index_catalog)
), events AS (
    SELECT unnest(aliases) AS alias_name, index_name, NULL AS plan_id, true AS joins
    FROM index_catalog
    UNION ALL
    SELECT alias_name, to_index, plan_id, true FROM switches
    UNION ALL
    SELECT alias_name, from_index, plan_id, false FROM switches WHERE from_index != to_index
)
SELECT alias_name, index_name, (SELECT count(*) FROM raw_docs WHERE _index = index_name) AS n_docs
FROM events
WHERE alias_name IS NOT NULL
GROUP BY alias_name, index_name
HAVING last(joins ORDER BY plan_id NULLS FIRST)
