SELECT _id, count(*) AS approx_changes, (sum(count(*)) OVER ())::BIGINT AS total_changes
FROM bulk_changes
WHERE _id IS NOT NULL
GROUP BY _id
QUALIFY approx_changes >= 0.005 * total_changes
