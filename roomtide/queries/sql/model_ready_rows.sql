SELECT hotel_id, stay_date, lead_time, decision_date, total_rooms, own_price_selected,
    log_own_price_selected, comp_count_available, target_gross_rooms_pickup, target_gross_bookings
FROM model_input_features
WHERE own_price_selected IS NOT NULL AND target_gross_rooms_pickup >= 0 AND comp_count_available > 0
