WITH written AS (
    SELECT _id, id, provider_id, title, description, updated_at, meta, bus, tech_histo
    FROM bulk_changes
    WHERE bulk_action = 'index' AND _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY seq DESC) = 1
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM target_docs ANTI JOIN written USING (_id)
