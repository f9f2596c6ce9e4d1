WITH changes AS (
    SELECT DISTINCT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'create', 'update', 'delete')
), since_reset AS (
    SELECT * FROM changes
    QUALIFY (seq < max(seq) FILTER (bulk_action IN ('index', 'delete')) OVER (PARTITION BY _id))
        IS NOT TRUE
)
SELECT * EXCLUDE (sent_at, received_at)
FROM since_reset
QUALIFY bulk_action != 'create' OR 1 = count(*) FILTER (bulk_action IN ('index', 'create'))
    OVER (PARTITION BY _id ORDER BY seq)
