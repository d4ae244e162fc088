WITH cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (decision_date, rooms_sold) FROM interval_long_panel
    ) PIVOT (
        max(gross_bookings) AS gross_bookings,
        max(rooms_pickup) AS rooms_pickup,
        max(own_price) AS own_price,
        max(comp_median) AS comp_median,
        max(comp_trimmed_mean_20) AS comp_trimmed_mean_20,
        max(comp_count_available) AS comp_count_available,
        max(rooms_available) AS rooms_available,
        max(total_rooms) AS total_rooms,
        max(occupancy) AS occupancy,
        max(cumulative_bookings) AS cumulative_bookings,
        max(cumulative_rooms) AS cumulative_rooms
        FOR lead_time IN (0, 1, 2, 3, 4, 5, 6, 7) GROUP BY hotel_id, stay_date
    )
), targets AS (
    SELECT hotel_id, stay_date,
        max(gross_bookings) FILTER (lead_time = 0) AS target_bookings_dba0,
        sum(gross_bookings)::BIGINT AS target_bookings_window_sum_0_7,
        sum(rooms_pickup)::BIGINT AS target_rooms_pickup_window_sum_0_7
    FROM interval_long_panel
    GROUP BY ALL
)
SELECT hotel_id, stay_date,
    COLUMNS('^(\d)_(.*)$') AS '\2_dba\1',
    COLUMNS('^target_'),
    (COLUMNS('^(\d)_(own_price|comp_median|comp_trimmed_mean_20)$') IS NULL)::INT
        AS '\2_dba\1_is_missing'
FROM cells JOIN targets USING (hotel_id, stay_date)
