WITH RECURSIVE moves AS (
    SELECT old_id, arg_max(new_id, move_id) AS new_id
    FROM id_moves
    WHERE old_id IS NOT NULL AND new_id IS NOT NULL
    GROUP BY old_id
), resolved AS (
    SELECT old_id, new_id AS final_id, (old_id != new_id)::BIGINT AS hops
    FROM moves
    WHERE old_id = new_id OR new_id NOT IN (SELECT old_id FROM moves)
    UNION ALL
    SELECT m.old_id, r.final_id, r.hops + 1
    FROM resolved r JOIN moves m ON m.new_id = r.old_id AND m.old_id != m.new_id
)
SELECT p.* REPLACE (coalesce(final_id, p.sale_id) AS sale_id),
       if(hops > 0, p.sale_id, NULL) AS former_sale_id
FROM unit_prices p
LEFT JOIN moves m ON m.old_id = p.sale_id
LEFT JOIN resolved r ON r.old_id = p.sale_id
WHERE m.old_id IS NULL OR final_id IS NOT NULL
