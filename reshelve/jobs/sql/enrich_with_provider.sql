SELECT s.*,
       CASE WHEN p.provider_id IS NOT NULL THEN
           {'provider_name': p.provider_name, 'country': p.country, 'stars': p.stars}
       END AS provider
FROM sale_docs s LEFT JOIN providers p ON p.provider_id = s.provider_id
