-- uses: typed_updates
WITH texts AS (
    SELECT DISTINCT update_id, [*COLUMNS('^order_.*_(timestamp|at|date)$')] AS texts FROM order_updates
), first_bad AS (
    SELECT update_id, order_id, received_at::DATE AS dt,
           [place FOR place IN range(1, 6) IF times[place] IS NULL AND trim(texts[place], ' ') <> ''][1] AS place
    FROM (SELECT *, [*COLUMNS('^order_.*_(timestamp|at|date)$')] AS times FROM typed_updates)
    JOIN texts USING (update_id)
)
SELECT update_id, order_id, dt, if(place IS NULL, 'landed', 'quarantine') AS destination,
       ['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
        'order_delivered_customer_date', 'order_estimated_delivery_date'][place] AS bad_column
FROM first_bad
