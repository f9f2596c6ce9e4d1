SELECT if(updated_at < TIMESTAMP '2024-01-01', strftime(updated_at, 'sale_%Y_%m'), 'sale')
    AS collection_name, *
FROM sale_docs
