SELECT * FROM sale_docs
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY md5(_id), _id)
    <= ceil(count(*) OVER (PARTITION BY provider_id) / 20)
