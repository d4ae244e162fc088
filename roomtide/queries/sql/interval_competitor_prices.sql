SELECT hotel_id, stay_date, lead_time, decision_date, competitor_id, token, comp_price
FROM interval_long_panel
JOIN competitor_map USING (hotel_id)
JOIN competitor_price_interval USING (competitor_id, stay_date, decision_date)
