WITH documents AS (
    SELECT 'source' AS store, _id, tech_histo FROM sale_docs
    UNION ALL
    SELECT 'target', _id, tech_histo FROM target_docs
), held AS (
    SELECT store, _id, entry.code AS code, count(*) AS times
    FROM (SELECT store, _id, unnest(tech_histo) AS entry FROM documents)
    WHERE entry.code IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT DISTINCT unnest(['source', 'target']) AS store, code FROM held
)
SELECT w.store, w.code, count(times) AS docs_with, count(*) FILTER (times > 1) AS docs_repeated,
       (SELECT count(*) FROM documents d WHERE d.store = w.store) - count(times) AS docs_without
FROM wanted w LEFT JOIN held USING (store, code)
GROUP BY w.store, w.code
