WITH units AS (
    SELECT _id AS parent_key, generate_subscripts(bus, 1)::INT - 1 AS unit_pos, unnest(bus) AS unit
    FROM sale_docs
), numbered AS (
    SELECT *, 1000000000000 + row_number() OVER (ORDER BY parent_key, unit_pos) - 1 AS new_id
    FROM units
    WHERE unit IS NOT NULL AND unit.bu IS DISTINCT FROM 'br'
)
SELECT new_id::VARCHAR AS _id, new_id AS id, parent_key, unit_pos,
       struct_insert(struct_update(unit, id := new_id), oldId := unit.id) AS bus
FROM numbered
