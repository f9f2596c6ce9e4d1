SELECT * FROM sale_docs
WHERE updated_at >= TIMESTAMP '2024-04-01 00:00:00' AND meta.tag IN ('beach', 'ski')
