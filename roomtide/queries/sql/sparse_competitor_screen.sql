SELECT hotel_id, series_id AS competitor_id,
    count(*) AS panel_rows,
    count(*) - count(d.price) AS missing_before,
    count(*) - count(f.price) AS missing_after,
    100 * missing_after / panel_rows AS missing_pct,
    2 * missing_after <= panel_rows AS kept
FROM price_series_days d
JOIN price_forward_fill f USING (hotel_id, kind, series_id, stay_date, lead_time)
WHERE kind = 'competitor'
GROUP BY 1, 2
