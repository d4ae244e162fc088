SELECT hotel_id,
    count(*) AS rows_ls_panel,
    count(DISTINCT stay_date) AS stay_dates,
    count(DISTINCT decision_date) AS decision_dates,
    100 * avg((gross_rooms_pickup = 0)::INT) AS zero_booking_rows_pct,
    avg(gross_bookings) AS mean_target_gross_bookings,
    avg(gross_rooms_pickup) AS mean_target_gross_rooms_pickup,
    avg(net_bookings) AS mean_target_net_bookings,
    avg(net_rooms_pickup) AS mean_target_net_rooms_pickup,
    100 * avg((own_price_selected IS NULL)::INT) AS own_price_selected_missing_pct,
    100 * avg((comp_count_available = 0)::INT) AS comp_no_quote_pct,
    100 * avg((comp_count_available >= 1)::INT) AS comp_ge1_pct,
    100 * avg((comp_count_available >= 2)::INT) AS comp_ge2_pct,
    100 * count(own_price_selected) FILTER (comp_count_available > 0) / count(*)
        AS complete_price_rows_pct,
    count(own_price_selected) FILTER (comp_count_available > 0) AS complete_price_rows,
    count(*) AS model_input_rows,
    any_value(own_price_selected_type) AS own_price_selected_type,
    any_value(own_price_selection_reason) AS own_price_selection_reason
FROM asof_long_panel
GROUP BY hotel_id
