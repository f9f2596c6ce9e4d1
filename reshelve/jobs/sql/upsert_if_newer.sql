WITH outcomes AS (
    SELECT _id, CASE
        WHEN t._id IS NULL THEN 'added'
        WHEN s._id IS NULL THEN 'untouched'
        WHEN s.updated_at > coalesce(t.updated_at, '-infinity') THEN 'replaced'
        ELSE 'kept' END AS outcome
    FROM sale_docs s FULL JOIN target_docs t USING (_id)
)
SELECT * FROM sale_docs JOIN outcomes USING (_id) WHERE outcome IN ('added', 'replaced')
UNION ALL
SELECT * FROM target_docs JOIN outcomes USING (_id) WHERE outcome IN ('kept', 'untouched')
