SELECT hotel_id, kind, series_id, stay_date, lead_time,
    last_value(d.price IGNORE NULLS) OVER so_far AS price,
    max(CASE WHEN d.price IS NOT NULL THEN stay_date END) OVER so_far AS source_stay_date
FROM price_series_days d
WINDOW so_far AS (PARTITION BY hotel_id, kind, series_id, lead_time ORDER BY stay_date)
