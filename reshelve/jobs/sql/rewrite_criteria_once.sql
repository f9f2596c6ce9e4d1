SELECT * EXCLUDE (done) REPLACE (
    if(done, bus, [CASE WHEN u IS NOT NULL THEN struct_update(u,
        locales := [CASE WHEN l IS NOT NULL THEN struct_update(l,
            criteria_filters := list_transform(l.criteria_filters, lambda c: CASE c.name
                WHEN 'c.pe' THEN {'name': c.name, 'code': c.label, 'label': c.code}
                WHEN '_c.de' THEN {'name': '_c_de', 'code': c.code, 'label': c.label}
                ELSE c END)
        ) END FOR l IN u.locales]
    ) END FOR u IN bus]) AS bus,
    if(done, tech_histo, list_append(tech_histo, {'code': 1, 'label':
        'Switch criteria_filters pension code and label values, '
        || 'Replace criteri_filters "_c.de" key to "_c_de" (regions)'})) AS tech_histo)
FROM (SELECT *, coalesce(list_contains([h.code FOR h IN tech_histo], 1), false) AS done
      FROM sale_docs)
