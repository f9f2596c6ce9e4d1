SELECT t.* REPLACE (
    coalesce(s.title, t.title) AS title,
    if(s.meta IS NULL, t.meta, {'rank': t.meta.rank, 'tag': coalesce(s.meta.tag, t.meta.tag)})
        AS meta)
FROM target_docs t LEFT JOIN sale_docs s ON s._id = t._id
