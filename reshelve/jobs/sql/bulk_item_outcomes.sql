WITH changes AS (
    SELECT DISTINCT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'create', 'update', 'delete')
), turns AS (
    SELECT *, coalesce(
        last_value(if(bulk_action = 'update', NULL, bulk_action != 'delete') IGNORE NULLS) OVER (
            PARTITION BY _id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        _id IN (SELECT _id FROM target_docs)) AS was_present
    FROM changes
), outcomes AS (
    SELECT seq, _id, bulk_action, CASE bulk_action
        WHEN 'index' THEN if(was_present, 'replaced', 'created')
        WHEN 'create' THEN if(was_present, 'exists', 'created')
        WHEN 'update' THEN if(was_present, 'updated', 'missing')
        WHEN 'delete' THEN if(was_present, 'deleted', 'missing') END AS outcome
    FROM turns
)
SELECT *, row_number() OVER (PARTITION BY _id ORDER BY seq)
    + (_id IN (SELECT _id FROM target_docs))::INT AS doc_version
FROM outcomes WHERE outcome NOT IN ('exists', 'missing')
UNION ALL
SELECT *, NULL FROM outcomes WHERE outcome IN ('exists', 'missing')
UNION ALL
SELECT DISTINCT seq, _id, bulk_action, 'invalid', NULL
FROM bulk_changes ANTI JOIN changes USING (seq)
