-- The orders once each one's newest update has replaced or added it.
-- uses: typed_orders, typed_updates
SELECT *
FROM (FROM typed_orders UNION ALL BY NAME FROM typed_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
