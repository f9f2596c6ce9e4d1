SELECT _id, title FROM sale_docs
WHERE list_has_any(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+'), ['lagoon', 'spa', 'île'])
