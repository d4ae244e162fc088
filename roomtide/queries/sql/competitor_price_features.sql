SELECT hotel_id, stay_date, lead_time, competitor_id, token,
    clipped_price AS comp_price_raw,
    ln(clipped_price) AS log_comp_price_raw,
    (clipped_price IS NULL)::INT AS is_missing
FROM inventory_scaffold
JOIN sparse_competitor_screen USING (hotel_id)
JOIN competitor_map USING (hotel_id, competitor_id)
LEFT JOIN (SELECT *, series_id AS competitor_id FROM price_outlier_clip WHERE kind = 'competitor')
    USING (hotel_id, competitor_id, stay_date, lead_time)
WHERE kept
