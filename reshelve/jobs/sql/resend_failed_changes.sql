WITH answered AS (
    SELECT seq, _id, bulk_action, count(DISTINCT attempt) AS attempts,
           arg_max_null(http_status, attempt) AS last_status,
           count(*) FILTER (http_status = 200) > 0 AS delivered
    FROM bulk_changes LEFT JOIN bulk_acks USING (seq)
    GROUP BY seq, _id, bulk_action
)
SELECT * EXCLUDE (delivered), CASE
    WHEN _id IS NULL OR (bulk_action IN ('index', 'create', 'update', 'delete')) IS NOT TRUE
        THEN 'invalid'
    WHEN EXISTS (
        SELECT 1 FROM answered later
        WHERE later._id = a._id AND later.seq > a.seq AND later.delivered
          AND later.bulk_action IN ('index', 'delete')) THEN 'superseded'
    WHEN last_status BETWEEN 400 AND 499 AND last_status != 429 THEN 'dead_letter'
    ELSE 'resend' END AS decision
FROM answered a
WHERE NOT delivered
