SELECT hotel_id, stay_date, lead_time, stay_date - lead_time AS decision_date, total_rooms
FROM (
    SELECT *, unnest(range(8))::INT AS lead_time
    FROM inventory_occupancy_daily SEMI JOIN active_hotels USING (hotel_id)
    WHERE stay_date BETWEEN '2025-07-01' AND '2026-02-28'
)
