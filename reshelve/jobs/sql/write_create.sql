SELECT * FROM target_docs
UNION ALL
SELECT _id, id, provider_id, title, description, updated_at, meta, bus, tech_histo
FROM bulk_changes ANTI JOIN target_docs USING (_id)
WHERE bulk_action = 'create' AND _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY seq) = 1
