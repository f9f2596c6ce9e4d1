SELECT date_trunc('hour', sent_at) AS hour_start,
       if(bulk_action IN ('index', 'create', 'update', 'delete'), bulk_action, 'invalid') AS verb,
       count(*) AS n_changes,
       count(DISTINCT _id) AS n_docs,
       count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS n_late,
       max(epoch_us(received_at) - epoch_us(sent_at)) AS max_lag_us
FROM (SELECT DISTINCT seq, sent_at, received_at, bulk_action, _id FROM bulk_changes)
WHERE sent_at IS NOT NULL
GROUP BY ALL
