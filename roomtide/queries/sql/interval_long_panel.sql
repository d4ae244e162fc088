SELECT c.*, own_price,
    coalesce(comp_count_available, 0) AS comp_count_available, comp_median, comp_trimmed_mean_20,
    total_rooms, rooms_sold, rooms_available, occupancy
FROM cumulative_pickup_curve c
JOIN active_hotels USING (hotel_id)
LEFT JOIN own_price_interval USING (hotel_id, stay_date, decision_date)
LEFT JOIN competitor_market_stats USING (hotel_id, stay_date, decision_date)
LEFT JOIN inventory_occupancy_daily USING (hotel_id, stay_date)
