WITH units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM sale_docs)
    WHERE unit IS NOT NULL
)
SELECT (SELECT count(*) FROM sale_docs) AS matched,
       count(DISTINCT parent_key) AS processed,
       (SELECT count(*) FROM sale_docs) - count(DISTINCT parent_key) AS dropped,
       count(*) AS emitted,
       count(*) - count(new_id) AS rejected,
       count(new_id) - count(DISTINCT new_id) AS superseded,
       count(DISTINCT new_id) AS written
FROM units
WHERE unit.bu IS DISTINCT FROM 'br'
