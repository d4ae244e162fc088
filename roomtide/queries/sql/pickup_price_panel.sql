SELECT s.*,
    coalesce(gross_rooms_pickup, 0) AS gross_rooms_pickup,
    coalesce(net_rooms_pickup, 0) AS net_rooms_pickup,
    own_price
FROM inventory_scaffold s
LEFT JOIN demand_gross_net_daily USING (hotel_id, stay_date, decision_date)
LEFT JOIN own_price_asof USING (hotel_id, stay_date, decision_date)
