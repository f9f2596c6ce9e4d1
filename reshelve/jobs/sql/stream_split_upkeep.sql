WITH parents AS (
    SELECT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'delete')
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY seq DESC) = 1 AND bulk_action = 'index'
), units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM parents)
    WHERE unit IS NOT NULL
)
SELECT new_id::VARCHAR AS _id, new_id AS id,
       struct_insert(struct_update(unit, id := new_id), oldId := unit.id) AS bus, parent_key, seq
FROM units
WHERE new_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY seq DESC, unit_pos DESC) = 1
