WITH days AS (
    SELECT hotel_id, stay_date, lead_time, stay_date - lead_time AS decision_date,
        coalesce(gross_bookings, 0) AS gross_bookings,
        coalesce(rooms_pickup, 0) AS rooms_pickup
    FROM (
        SELECT *, unnest(range(8))::INT AS lead_time
        FROM (SELECT DISTINCT hotel_id, stay_date FROM demand_uncancelled_daily)
    )
    LEFT JOIN demand_uncancelled_daily USING (hotel_id, stay_date, lead_time)
)
SELECT *,
    (sum(gross_bookings) OVER so_far)::BIGINT AS cumulative_bookings,
    (sum(rooms_pickup) OVER so_far)::BIGINT AS cumulative_rooms
FROM days
WHERE decision_date >= '2025-07-01'
WINDOW so_far AS (PARTITION BY hotel_id, stay_date ORDER BY decision_date)
