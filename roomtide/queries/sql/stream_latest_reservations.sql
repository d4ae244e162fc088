SELECT row_uid, hotel_id, reservation_id, stay_date, decision_date, number_of_rooms, status_code,
    is_live
FROM booking_versions
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, reservation_id, stay_date
    ORDER BY pms_updated_at DESC NULLS FIRST, row_uid DESC
) = 1
