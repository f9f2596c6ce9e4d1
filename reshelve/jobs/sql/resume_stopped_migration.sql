SELECT * REPLACE (list_append(tech_histo, {'code': 9, 'label': 'v9'}) AS tech_histo)
FROM sale_docs
