WITH units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM sale_docs)
    WHERE unit IS NOT NULL
), children AS (
    SELECT new_id::VARCHAR AS _id, new_id AS id,
           [struct_insert(struct_update(unit, id := new_id), oldId := unit.id)] AS bus
    FROM units
    WHERE new_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY parent_key DESC, unit_pos DESC) = 1
)
SELECT * REPLACE (
    [CASE WHEN u IS NOT NULL THEN struct_insert(u, oldId := NULL::BIGINT) END FOR u IN bus] AS bus)
FROM sale_docs ANTI JOIN children USING (_id)
UNION ALL BY NAME
SELECT * FROM children
