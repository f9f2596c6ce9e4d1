WITH changes AS (
    SELECT DISTINCT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'create', 'update', 'delete')
)
SELECT c.* EXCLUDE (sent_at, received_at),
       CASE WHEN p.provider_id IS NOT NULL THEN
           {'provider_name': p.provider_name, 'country': p.country, 'stars': p.stars}
       END AS provider
FROM changes c LEFT JOIN providers p ON p.provider_id = c.provider_id
