WITH members AS (
    SELECT DISTINCT unnest(aliases) AS alias_name, index_name AS _index FROM index_catalog
)
SELECT alias_name, _type, _id, _index, _source, count(*) OVER copies AS n_copies
FROM raw_docs JOIN members USING (_index)
WHERE alias_name IS NOT NULL
WINDOW copies AS (PARTITION BY alias_name, _type, _id)
QUALIFY _index = max(_index) OVER copies
