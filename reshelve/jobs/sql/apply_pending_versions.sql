WITH v1 AS (
SELECT * EXCLUDE (done) REPLACE (
    if(done, bus, [CASE WHEN u IS NOT NULL THEN struct_update(u,
        locales := [CASE WHEN l IS NOT NULL THEN struct_update(l,
            criteria_filters := list_transform(l.criteria_filters, lambda c: CASE c.name
                WHEN 'c.pe' THEN {'name': c.name, 'code': c.label, 'label': c.code}
                WHEN '_c.de' THEN {'name': '_c_de', 'code': c.code, 'label': c.label}
                ELSE c END)
        ) END FOR l IN u.locales]
    ) END FOR u IN bus]) AS bus,
    if(done, tech_histo, list_append(tech_histo, {'code': 1, 'label': 'v1'})) AS tech_histo)
FROM (SELECT *, coalesce(list_contains([h.code FOR h IN tech_histo], 1), false) AS done
      FROM sale_docs)
), v2 AS (
SELECT * EXCLUDE (done) REPLACE (
    if(done, bus, [CASE WHEN u IS NOT NULL THEN struct_update(u,
        locales := [CASE WHEN l IS NOT NULL THEN struct_update(l,
            criteria_filters := list_filter(l.criteria_filters, lambda c, i:
                c IS NULL OR len(list_filter(l.criteria_filters[:i], lambda p: p IS NOT NULL
                    AND p.name IS NOT DISTINCT FROM c.name
                    AND p.code IS NOT DISTINCT FROM c.code)) = 1)
        ) END FOR l IN u.locales]
    ) END FOR u IN bus]) AS bus,
    if(done, tech_histo, list_append(tech_histo, {'code': 2, 'label': 'v2'})) AS tech_histo)
FROM (SELECT *, coalesce(list_contains([h.code FOR h IN tech_histo], 2), false) AS done
      FROM v1)
)
SELECT * EXCLUDE (done) REPLACE (
    if(done, bus, list_filter(bus, lambda u: u.bu IS DISTINCT FROM 'br')) AS bus,
    if(done, tech_histo, list_append(tech_histo, {'code': 3, 'label': 'v3'})) AS tech_histo)
FROM (SELECT *, coalesce(list_contains([h.code FOR h IN tech_histo], 3), false) AS done
      FROM v2)
