SELECT _id, title,
       CASE WHEN meta IS NOT NULL THEN {'tag': meta.tag} END AS meta,
       [CASE WHEN u IS NOT NULL THEN {
           'bu': u.bu,
           'locales': [CASE WHEN l IS NOT NULL THEN {'lang': l.lang} END FOR l IN u.locales]
       } END FOR u IN bus] AS bus
FROM sale_docs
