WITH lines AS (
    SELECT l_orderkey, list(
        {'line_no': l_linenumber, 'part_id': l_partkey, 'supplier_id': l_suppkey,
         'state': l_linestatus}
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
                 l_linestatus NULLS FIRST) AS order_lines
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT o_orderkey::VARCHAR AS _id, o_orderkey AS id, c_name AS customer_name,
       coalesce(order_lines, []) AS order_lines
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN lines ON l_orderkey = o_orderkey
