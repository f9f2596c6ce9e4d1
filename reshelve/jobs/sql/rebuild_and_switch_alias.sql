SELECT 'sale_v2' AS member, * FROM sale_docs
UNION ALL
SELECT 'other', * FROM target_docs
