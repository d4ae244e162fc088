SELECT count(DISTINCT hotel_id) AS hotels_processed,
    count(*) AS rows_ls_panel_total,
    count(DISTINCT (hotel_id, stay_date)) AS stay_dates_total,
    count(*) AS model_input_rows_total,
    count(own_price_selected) FILTER (comp_count_available > 0) AS model_ready_rows_total,
    100 * model_ready_rows_total / count(*) AS model_ready_rows_pct_total,
    100 * avg((gross_rooms_pickup = 0)::INT) AS weighted_zero_booking_rows_pct,
    100 * avg((own_price_selected IS NULL)::INT) AS weighted_own_price_selected_missing_pct,
    100 * avg((comp_count_available = 0)::INT) AS weighted_comp_no_quote_pct,
    model_ready_rows_pct_total AS weighted_complete_price_rows_pct,
    avg(gross_rooms_pickup) AS target_mean_gross_rooms_pickup,
    avg(gross_bookings) AS target_mean_gross_bookings,
    DATE '2026-02-28' AS stay_date_end_applied,
    DATE '2026-03-06' AS realized_cutoff_applied,
    DATE '2025-07-01' AS decision_date_start_applied,
    DATE '2025-07-01' AS price_created_at_start_applied
FROM asof_long_panel
HAVING count(*) > 0
