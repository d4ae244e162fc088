SELECT hotel_id, stay_date, decision_date, (stay_date - decision_date)::INT AS lead_time,
    count(*) AS gross_bookings,
    coalesce(sum(number_of_rooms), 0)::BIGINT AS gross_rooms_pickup,
    count(*) FILTER (is_live) AS net_bookings,
    coalesce(sum(number_of_rooms) FILTER (is_live), 0)::BIGINT AS net_rooms_pickup
FROM latest_reservation_versions
WHERE is_paid AND stay_date - decision_date BETWEEN 0 AND 7
GROUP BY ALL
