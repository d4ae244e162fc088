SELECT hotel_id, stay_date, decision_date, lead_time,
    count(*) AS gross_bookings,
    coalesce(sum(number_of_rooms), 0)::BIGINT AS rooms_pickup
FROM (
    SELECT * FROM booking_versions
    WHERE booked_at >= '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, reservation_id, stay_date
        ORDER BY pms_updated_at DESC NULLS FIRST, row_uid DESC
    ) = 1
)
WHERE is_live AND lead_time >= 0
GROUP BY ALL
