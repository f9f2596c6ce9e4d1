SELECT * REPLACE (
    CASE WHEN meta IS NOT NULL THEN
        {'rank': TRY_CAST(meta.rank AS INT), 'tag': meta.tag, 'note': NULL::VARCHAR} END AS meta,
    [CASE WHEN u IS NOT NULL THEN struct_update(u, id := u.id::VARCHAR) END FOR u IN bus] AS bus,
    tech_histo::STRUCT(code BIGINT, label VARCHAR)[] AS tech_histo),
    NULL::BOOLEAN AS added
FROM sale_docs s
WHERE s.meta.rank IS NULL
   OR (regexp_full_match(s.meta.rank, ' *[+-]?[0-9]+ *')
       AND TRY_CAST(s.meta.rank AS INT) IS NOT NULL)
