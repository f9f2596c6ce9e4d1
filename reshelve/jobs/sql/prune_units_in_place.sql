SELECT * EXCLUDE (kept) REPLACE (if(len(kept) > 0, kept, bus) AS bus)
FROM (SELECT *, list_filter(bus, lambda u: u.bu IS DISTINCT FROM 'br') AS kept FROM sale_docs)
