SELECT c.seq, c._id, a.seq IS NOT NULL AS confirmed, a.acked_at, a.attempt
FROM bulk_changes c
LEFT JOIN bulk_acks a ON a.seq = c.seq AND a.http_status = 200
    AND a.acked_at BETWEEN c.received_at AND c.received_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY a.acked_at, a.attempt) = 1
