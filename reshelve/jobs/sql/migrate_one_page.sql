SELECT *
FROM (SELECT * FROM sale_docs WHERE provider_id IS NOT NULL ORDER BY _id LIMIT 50 OFFSET 100)
WHERE len(bus) > 0
