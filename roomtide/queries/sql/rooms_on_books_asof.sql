WITH known AS (
    SELECT s.hotel_id, s.stay_date, s.lead_time, v.is_live, v.number_of_rooms
    FROM inventory_scaffold s JOIN booking_versions v USING (hotel_id, stay_date)
    WHERE v.decision_date <= s.decision_date AND coalesce(v.pms_updated_at::DATE <= s.decision_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY s.hotel_id, s.stay_date, s.lead_time, v.reservation_id
        ORDER BY v.pms_updated_at DESC NULLS FIRST, v.row_uid DESC
    ) = 1
),
on_books AS (
    SELECT hotel_id, stay_date, lead_time, count(*) AS bookings, sum(number_of_rooms) AS rooms
    FROM known WHERE is_live GROUP BY ALL
),
hindsight AS (
    SELECT s.hotel_id, s.stay_date, s.lead_time, sum(v.number_of_rooms) AS later_rooms
    FROM inventory_scaffold s JOIN latest_reservation_versions v USING (hotel_id, stay_date)
    WHERE v.is_live AND v.decision_date <= s.decision_date
    GROUP BY ALL
)
SELECT hotel_id, stay_date, lead_time, decision_date, total_rooms,
    coalesce(bookings, 0) AS bookings_on_books, coalesce(rooms, 0)::BIGINT AS rooms_on_books,
    coalesce(later_rooms, 0)::BIGINT AS hindsight_rooms, coalesce(rooms, 0) / total_rooms AS occupancy_asof
FROM inventory_scaffold
LEFT JOIN on_books USING (hotel_id, stay_date, lead_time)
LEFT JOIN hindsight USING (hotel_id, stay_date, lead_time)
