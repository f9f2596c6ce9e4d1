SELECT _index, _type, place // 50 AS page_no, min(_id) AS first_id, max(_id) AS last_id,
       count(*) AS n_docs, coalesce(sum(strlen(_source)), 0)::BIGINT AS n_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY _index, _type ORDER BY _id) - 1 AS place
      FROM raw_docs)
GROUP BY ALL
