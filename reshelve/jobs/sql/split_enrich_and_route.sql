WITH units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM sale_docs)
    WHERE unit IS NOT NULL
)
SELECT 'sale_' || unit.bu AS collection_name, new_id::VARCHAR AS _id, new_id AS id,
       struct_insert(struct_update(unit, id := new_id), oldId := unit.id) AS bus,
       title, provider_name
FROM units LEFT JOIN providers USING (provider_id)
WHERE new_id IS NOT NULL AND unit.active = 'published'
QUALIFY row_number() OVER (PARTITION BY unit.bu, new_id ORDER BY parent_key DESC, unit_pos DESC) = 1
