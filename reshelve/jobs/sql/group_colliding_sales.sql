WITH RECURSIVE units AS (
    SELECT *, TRY_CAST(sale_id::HUGEINT + 100000 * (list_position(
        ['fr', 'uk', 'it', 'es', 'pl', 'ch', 'be', 'nl', 'de'], unit.bu) - 1) AS BIGINT) AS new_id
    FROM (
        SELECT * EXCLUDE (_id, id, bus), _id AS parent_key, id AS sale_id,
               unnest(bus) AS unit, generate_subscripts(bus, 1)::INT - 1 AS unit_pos
        FROM sale_docs)
    WHERE unit IS NOT NULL
), links AS (
    SELECT DISTINCT a.parent_key AS here, b.parent_key AS there
    FROM units a JOIN units b USING (new_id)
    WHERE a.parent_key != b.parent_key
), reachable AS (
    SELECT here, there FROM links
    UNION
    SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there
)
SELECT here AS _id, min(there) AS group_key, count(*) AS group_size
FROM reachable
GROUP BY here
