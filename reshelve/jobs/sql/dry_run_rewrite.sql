WITH units AS (
    SELECT _id, generate_subscripts(bus, 1)::INT - 1 AS unit_pos, unnest(bus) AS u
    FROM sale_docs
    WHERE NOT coalesce(list_contains([h.code FOR h IN tech_histo], 1), false)
), locales AS (
    SELECT * EXCLUDE (u), generate_subscripts(u.locales, 1)::INT - 1 AS locale_pos,
           unnest(u.locales) AS l
    FROM units
), criteria AS (
    SELECT * EXCLUDE (l), generate_subscripts(l.criteria_filters, 1)::INT - 1 AS criterion_pos,
           unnest(l.criteria_filters) AS c
    FROM locales
), boards AS (
    SELECT * FROM criteria WHERE c.name = 'c.pe' AND c.code IS DISTINCT FROM c.label
)
SELECT * EXCLUDE (c), 'name' AS field_name, c.name AS old_value, '_c_de' AS new_value
FROM criteria WHERE c.name = '_c.de'
UNION ALL SELECT * EXCLUDE (c), 'code', c.code, c.label FROM boards
UNION ALL SELECT * EXCLUDE (c), 'label', c.label, c.code FROM boards
