SELECT hotel_id,
    (row_number() OVER (PARTITION BY hotel_id ORDER BY stay_date, decision_date))::INT AS row_no,
    stay_date, decision_date, lead_time, own_price_selected, comp_count_available,
    target_gross_rooms_pickup, target_gross_bookings
FROM model_input_features
QUALIFY row_no <= 100
