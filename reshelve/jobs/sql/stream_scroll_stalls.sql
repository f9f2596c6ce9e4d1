WITH responses AS (
    SELECT DISTINCT response_id, scan_id, fetched_at,
           json_extract(if(json_valid(response), response, NULL), '$.hits.hits') AS hits
    FROM scroll_pages
), gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY scan_id ORDER BY fetched_at) AS gap
    FROM responses
), placed AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECOND)
        OVER (PARTITION BY scan_id ORDER BY fetched_at) AS stretch
    FROM gaps
)
SELECT scan_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_responses,
       count(*) FILTER (json_type(hits) IS DISTINCT FROM 'ARRAY') AS n_bad,
       coalesce(sum(json_array_length(hits)), 0)::BIGINT AS n_hits
FROM placed
GROUP BY scan_id, stretch
