SELECT hotel_id, lead_time,
    count(*) AS row_count,
    100 * avg((target_gross_rooms_pickup = 0)::INT) AS zero_booking_pct,
    100 * avg(own_price_selected_missing) AS own_price_selected_missing_pct,
    100 * avg((comp_count_available = 0)::INT) AS comp_no_quote_pct,
    avg(target_gross_rooms_pickup) AS mean_target_gross_rooms_pickup,
    avg(target_gross_bookings) AS mean_target_gross_bookings
FROM model_input_features
GROUP BY ALL
