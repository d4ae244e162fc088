SELECT hotel_id, stay_date,
    avg(own_price) AS own_price_mean_0_7,
    stddev_samp(own_price) AS own_price_std_0_7,
    min(own_price)::DOUBLE AS own_price_min_0_7,
    max(own_price)::DOUBLE AS own_price_max_0_7,
    max(own_price::DOUBLE) FILTER (lead_time = 0)
        - max(own_price) FILTER (lead_time = 7) AS own_price_dba0_minus_dba7,
    own_price_dba0_minus_dba7 / 7 AS own_price_slope_7_to_0,
    avg(comp_median) AS comp_median_mean_0_7,
    stddev_samp(comp_median) AS comp_median_std_0_7,
    min(comp_median)::DOUBLE AS comp_median_min_0_7,
    max(comp_median)::DOUBLE AS comp_median_max_0_7,
    max(comp_median::DOUBLE) FILTER (lead_time = 0)
        - max(comp_median) FILTER (lead_time = 7) AS comp_median_dba0_minus_dba7,
    comp_median_dba0_minus_dba7 / 7 AS comp_median_slope_7_to_0,
    avg(comp_trimmed_mean_20) AS comp_trimmed_mean_20_mean_0_7,
    stddev_samp(comp_trimmed_mean_20) AS comp_trimmed_mean_20_std_0_7,
    min(comp_trimmed_mean_20)::DOUBLE AS comp_trimmed_mean_20_min_0_7,
    max(comp_trimmed_mean_20)::DOUBLE AS comp_trimmed_mean_20_max_0_7,
    max(comp_trimmed_mean_20::DOUBLE) FILTER (lead_time = 0)
        - max(comp_trimmed_mean_20) FILTER (lead_time = 7) AS comp_trimmed_mean_20_dba0_minus_dba7,
    comp_trimmed_mean_20_dba0_minus_dba7 / 7 AS comp_trimmed_mean_20_slope_7_to_0,
    avg(gross_bookings) AS gross_bookings_mean_0_7,
    stddev_samp(gross_bookings) AS gross_bookings_std_0_7,
    min(gross_bookings)::DOUBLE AS gross_bookings_min_0_7,
    max(gross_bookings)::DOUBLE AS gross_bookings_max_0_7,
    max(gross_bookings::DOUBLE) FILTER (lead_time = 0)
        - max(gross_bookings) FILTER (lead_time = 7) AS gross_bookings_dba0_minus_dba7,
    gross_bookings_dba0_minus_dba7 / 7 AS gross_bookings_slope_7_to_0,
    avg(rooms_pickup) AS rooms_pickup_mean_0_7,
    stddev_samp(rooms_pickup) AS rooms_pickup_std_0_7,
    min(rooms_pickup)::DOUBLE AS rooms_pickup_min_0_7,
    max(rooms_pickup)::DOUBLE AS rooms_pickup_max_0_7,
    max(rooms_pickup::DOUBLE) FILTER (lead_time = 0)
        - max(rooms_pickup) FILTER (lead_time = 7) AS rooms_pickup_dba0_minus_dba7,
    rooms_pickup_dba0_minus_dba7 / 7 AS rooms_pickup_slope_7_to_0,
    own_price_mean_0_7 / comp_median_mean_0_7 AS own_to_comp_mean_ratio_0_7,
    own_price_mean_0_7 - comp_median_mean_0_7 AS own_minus_comp_mean_0_7
FROM interval_long_panel
GROUP BY hotel_id, stay_date
