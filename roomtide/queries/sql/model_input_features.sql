SELECT hotel_id, stay_date, lead_time, decision_date,
    lead_time AS dba, lead_time / 7 AS dba_norm_7,
    (dba = 1)::INT AS dba_1, (dba = 2)::INT AS dba_2, (dba = 3)::INT AS dba_3,
    (dba = 4)::INT AS dba_4, (dba = 5)::INT AS dba_5, (dba = 6)::INT AS dba_6,
    (dba = 7)::INT AS dba_7,
    total_rooms, own_price_selected, ln(own_price_selected) AS log_own_price_selected,
    own_price_selected_type, own_price_selection_reason, comp_count_available,
    (isodow(stay_date) - 1)::INT AS stay_dow, month(stay_date)::INT AS stay_month,
    sin(2 * pi() * week(stay_date) / 53) AS sin_woy, cos(2 * pi() * week(stay_date) / 53) AS cos_woy,
    sin(2 * pi() * stay_month / 12) AS sin_month, cos(2 * pi() * stay_month / 12) AS cos_month,
    sin(2 * pi() * stay_dow / 7) AS sin_dow, cos(2 * pi() * stay_dow / 7) AS cos_dow,
    (own_price_selected IS NULL)::INT AS own_price_selected_missing,
    gross_rooms_pickup AS target_gross_rooms_pickup,
    gross_bookings AS target_gross_bookings
FROM asof_long_panel
