SELECT _id, id, provider_id, title, updated_at,
       CASE WHEN meta IS NOT NULL THEN {'tag': meta.tag} END AS meta,
       [CASE WHEN u IS NOT NULL THEN {
           'id': u.id, 'bu': u.bu, 'active': u.active,
           'locales': [CASE WHEN l IS NOT NULL THEN
               {'lang': l.lang, 'criteria_filters': l.criteria_filters} END FOR l IN u.locales]
       } END FOR u IN bus] AS bus,
       tech_histo
FROM sale_docs
