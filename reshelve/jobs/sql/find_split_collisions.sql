WITH units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM sale_docs)
    WHERE unit IS NOT NULL
)
SELECT parent_key, unit_pos, unit.bu AS bu, new_id,
       count(*) OVER rivals AS n_claims,
       count(DISTINCT parent_key) OVER rivals AS n_parents,
       row_number() OVER (PARTITION BY new_id ORDER BY parent_key DESC, unit_pos DESC) = 1 AS wins
FROM units
WHERE new_id IS NOT NULL
WINDOW rivals AS (PARTITION BY new_id)
QUALIFY n_claims > 1
