WITH changes AS (
    SELECT DISTINCT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'create', 'update', 'delete')
)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY seq) AS nth, bulk_action,
       if(bulk_action = 'delete', NULL, id) AS id,
       if(bulk_action = 'delete', NULL, provider_id) AS provider_id,
       if(bulk_action = 'delete', NULL, title) AS title,
       if(bulk_action = 'delete', NULL, description) AS description,
       if(bulk_action = 'delete', NULL, date_trunc('second', updated_at)) AS updated_at,
       if(bulk_action = 'delete', NULL, meta) AS meta,
       if(bulk_action = 'delete', NULL, bus) AS bus,
       if(bulk_action = 'delete', NULL, tech_histo) AS tech_histo
FROM changes
