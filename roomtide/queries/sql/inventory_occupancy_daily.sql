SELECT hotel_id, stay_date,
    sum(total_qty)::BIGINT AS total_rooms,
    sum(definitive_sold)::BIGINT AS rooms_sold,
    sum(definitive_availability)::BIGINT AS rooms_available,
    sum(definitive_sold) / sum(total_qty) AS occupancy
FROM inventories
WHERE hotel_id IS NOT NULL AND stay_date IS NOT NULL AND is_active AND total_qty > 0
GROUP BY ALL
