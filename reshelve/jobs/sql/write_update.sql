WITH bodies AS (
    SELECT -1e30::HUGEINT AS seq, * FROM target_docs
    UNION ALL BY NAME
    SELECT * FROM bulk_changes SEMI JOIN target_docs USING (_id) WHERE bulk_action = 'update'
)
SELECT _id,
       arg_max(id, seq) AS id,
       arg_max(provider_id, seq) AS provider_id,
       arg_max(title, seq) AS title,
       arg_max(description, seq) AS description,
       arg_max(updated_at, seq) AS updated_at,
       CASE WHEN count(meta) > 0 THEN
           {'rank': arg_max(meta.rank, seq), 'tag': arg_max(meta.tag, seq)} END AS meta,
       arg_max(bus, seq) AS bus,
       arg_max(tech_histo, seq) AS tech_histo
FROM bodies
GROUP BY _id
