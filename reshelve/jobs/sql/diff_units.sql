WITH s AS (
    SELECT _id, unit.bu AS bu, unit,
           (row_number() OVER (PARTITION BY _id, unit.bu ORDER BY place))::INT AS nth
    FROM (SELECT _id, unnest(bus) AS unit, generate_subscripts(bus, 1) AS place
          FROM sale_docs SEMI JOIN target_docs USING (_id))
    WHERE unit IS NOT NULL
), t AS (
    SELECT _id, unit.bu AS bu, unit,
           (row_number() OVER (PARTITION BY _id, unit.bu ORDER BY place))::INT AS nth
    FROM (SELECT _id, unnest(bus) AS unit, generate_subscripts(bus, 1) AS place
          FROM target_docs SEMI JOIN sale_docs USING (_id))
    WHERE unit IS NOT NULL
)
SELECT coalesce(s._id, t._id) AS _id, coalesce(s.bu, t.bu) AS bu, coalesce(s.nth, t.nth) AS nth,
       CASE WHEN t._id IS NULL THEN 'source_only'
            WHEN s._id IS NULL THEN 'target_only' ELSE 'changed' END AS difference,
       s.unit.active AS source_active, t.unit.active AS target_active,
       list_filter([
           if(s.unit.id IS DISTINCT FROM t.unit.id, 'id', NULL),
           if(s.unit.active IS DISTINCT FROM t.unit.active, 'active', NULL),
           if(s.unit.locales IS DISTINCT FROM t.unit.locales, 'locales', NULL)
       ], lambda name: name IS NOT NULL AND s._id = t._id) AS differing_fields
FROM s FULL JOIN t ON s._id = t._id AND s.bu IS NOT DISTINCT FROM t.bu AND s.nth = t.nth
WHERE s.unit IS DISTINCT FROM t.unit
