SELECT *, least(greatest(price, lower_bound), upper_bound) AS clipped_price
FROM (
    SELECT f.hotel_id, kind, series_id, stay_date, lead_time, price,
        quantile_cont(price, 0.01) OVER series AS lower_bound,
        quantile_cont(price, 0.99) OVER series AS upper_bound
    FROM price_forward_fill f
    LEFT JOIN sparse_competitor_screen s ON s.hotel_id = f.hotel_id AND competitor_id = series_id
    WHERE price IS NOT NULL AND (kind = 'own' OR kept)
    WINDOW series AS (PARTITION BY f.hotel_id, kind, series_id)
)
