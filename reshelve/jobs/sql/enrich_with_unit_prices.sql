WITH in_force AS (
    SELECT s._id, p.*
    FROM sale_docs s JOIN unit_prices p ON p.sale_id = s.id AND p.valid_from <= s.updated_at
    QUALIFY row_number() OVER (PARTITION BY _id, bu ORDER BY valid_from DESC, price_id DESC) = 1
), per_sale AS (
    SELECT _id, list({'bu': bu, 'price': {'price_cents': price_cents, 'currency': currency}})
        AS prices
    FROM in_force
    WHERE price_cents >= 0
    GROUP BY _id
)
SELECT * EXCLUDE (prices) REPLACE ([
    CASE WHEN u IS NOT NULL THEN
        struct_insert(u, price := [p.price FOR p IN prices IF p.bu = u.bu][1]) END
    FOR u IN bus] AS bus)
FROM sale_docs LEFT JOIN per_sale USING (_id)
