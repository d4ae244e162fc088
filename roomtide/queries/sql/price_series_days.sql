SELECT hotel_id, 'own' AS kind, hotel_id AS series_id, stay_date, lead_time, decision_date,
    observed_date, own_price AS price
FROM inventory_scaffold
LEFT JOIN own_price_asof USING (hotel_id, stay_date, lead_time, decision_date)
UNION ALL
SELECT hotel_id, 'competitor', competitor_id, stay_date, lead_time, decision_date,
    observed_date, comp_price_raw
FROM inventory_scaffold
JOIN competitor_map USING (hotel_id)
LEFT JOIN competitor_price_asof USING (hotel_id, competitor_id, stay_date, lead_time, decision_date)
