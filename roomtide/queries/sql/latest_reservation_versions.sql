SELECT row_uid, hotel_id, reservation_id, stay_date, decision_date, number_of_rooms, status_code,
    is_paid, is_live, count(DISTINCT row_uid) OVER night AS versions
FROM booking_versions
WHERE stay_date BETWEEN '2025-07-01' AND '2026-02-28'
WINDOW night AS (PARTITION BY hotel_id, reservation_id, stay_date)
QUALIFY row_number() OVER (night ORDER BY pms_updated_at DESC NULLS FIRST, row_uid DESC) = 1
