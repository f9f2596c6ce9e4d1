WITH judged AS (
    SELECT *, CASE
        WHEN tech_histo[-1].code = 1 THEN 'rolled_back'
        WHEN list_contains([h.code FOR h IN tech_histo], 1) THEN 'blocked'
        ELSE 'not_migrated' END AS outcome
    FROM sale_docs
)
SELECT * FROM judged WHERE outcome != 'rolled_back'
UNION ALL
SELECT * REPLACE (
    [CASE WHEN u IS NOT NULL THEN struct_update(u,
        locales := [CASE WHEN l IS NOT NULL THEN struct_update(l,
            criteria_filters := list_transform(l.criteria_filters, lambda c: CASE c.name
                WHEN 'c.pe' THEN {'name': c.name, 'code': c.label, 'label': c.code}
                WHEN '_c_de' THEN {'name': '_c.de', 'code': c.code, 'label': c.label}
                ELSE c END)
        ) END FOR l IN u.locales]
    ) END FOR u IN bus] AS bus,
    list_filter(tech_histo, lambda h: h.code IS DISTINCT FROM 1) AS tech_histo)
FROM judged WHERE outcome = 'rolled_back'
