SELECT (row_number() OVER (ORDER BY updated_at DESC NULLS LAST, _id))::INT AS hit_no, *
FROM sale_docs
QUALIFY hit_no <= 100
