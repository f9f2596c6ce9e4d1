SELECT id::VARCHAR AS _id, * EXCLUDE (_id), s._id AS former_id,
       count(*) OVER (PARTITION BY id) AS n_claims
FROM sale_docs s
WHERE id IS NOT NULL
QUALIFY s._id = max(s._id) OVER (PARTITION BY id)
