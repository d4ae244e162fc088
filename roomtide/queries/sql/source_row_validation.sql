WITH checked AS (
    SELECT 'reservations' AS source_table, hotel_id, stay_date,
        CASE WHEN booked_at IS NULL THEN 'no_booked_at' ELSE 'ok' END AS own_verdict
    FROM reservations
    UNION ALL
    SELECT source_table, hotel_id, stay_date,
        CASE WHEN created_at IS NULL THEN 'no_created_at'
            WHEN isfinite(price) AND price > 0 THEN 'ok' ELSE 'bad_price' END
    FROM (SELECT 'rate_amounts' AS source_table, * FROM rate_amounts
        UNION ALL SELECT 'ota_rates', * FROM ota_rates)
    UNION ALL
    SELECT 'inventories', hotel_id, stay_date,
        CASE WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN total_qty > 0 THEN 'ok' ELSE 'no_rooms' END
    FROM inventories
)
SELECT source_table,
    CASE WHEN hotel_id IS NULL THEN 'no_hotel'
        WHEN stay_date IS NULL THEN 'no_stay_date' ELSE own_verdict END AS verdict,
    count(*) AS row_count,
    count(DISTINCT hotel_id) AS hotel_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_pct
FROM checked
GROUP BY 1, 2
