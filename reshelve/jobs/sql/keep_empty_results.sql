WITH results AS (SELECT * REPLACE (list_filter(bus, lambda u: u.bu = 'fr') AS bus) FROM sale_docs)
SELECT * FROM results WHERE len(bus) > 0
UNION ALL BY NAME
SELECT _id FROM results WHERE coalesce(len(bus), 0) = 0
UNION ALL BY NAME
SELECT * FROM target_docs ANTI JOIN results USING (_id)
