-- uses: key_coverage, translation_coverage, itemless_order_payments, unpaid_orders_with_items
FROM (SELECT left_keys AS customer_zips, right_keys AS location_zips, shared_keys AS shared_zips,
             coverage_pct AS zip_coverage_pct
      FROM key_coverage WHERE relation = 'customers_geolocation')
POSITIONAL JOIN translation_coverage POSITIONAL JOIN itemless_order_payments POSITIONAL JOIN unpaid_orders_with_items
