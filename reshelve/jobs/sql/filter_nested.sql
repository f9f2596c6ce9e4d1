WITH units AS (SELECT _id, unnest(bus) AS u FROM sale_docs),
locales AS (SELECT _id, unnest(u.locales) AS l FROM units WHERE u.bu = 'fr'),
criteria AS (SELECT _id, unnest(l.criteria_filters) AS c FROM locales WHERE l.lang = 'fr')
SELECT * FROM sale_docs
WHERE _id IN (SELECT _id FROM criteria WHERE c.name IN ('_c.de', '_c_de') AND c.code = 'R0')
