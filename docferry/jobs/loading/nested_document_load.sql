WITH lines AS (
    SELECT l_orderkey,
           list({'line_no': l_linenumber, 'part_id': l_partkey, 'ship_ts': ship_ts}
                ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, ship_ts NULLS FIRST) AS order_lines
    FROM (SELECT *, floor(epoch_us(l_shipdate) * 0.001)::BIGINT AS ship_ts FROM lineitem)
    GROUP BY l_orderkey
)
SELECT o_orderkey AS order_id, floor(epoch_us(o_orderdate) * 0.001)::BIGINT AS order_ts,
       c_name AS customer_name, coalesce(len(order_lines), 0)::INTEGER AS n_lines,
       coalesce(order_lines, []) AS order_lines
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN lines ON l_orderkey = o_orderkey
