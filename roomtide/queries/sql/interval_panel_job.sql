WITH quoted AS (
    SELECT hotel_id, count(*) AS k
    FROM competitor_map SEMI JOIN competitor_price_interval USING (competitor_id)
    GROUP BY ALL
)
SELECT hotel_id,
    count(*) AS rows_long,
    count(DISTINCT stay_date) AS rows_wide,
    count(DISTINCT stay_date) AS rows_features,
    100 * avg((own_price IS NULL)::INT) AS own_price_missing_long_pct,
    100 * (1 - sum(comp_count_available) / sum(k)) AS comp_raw_missing_long_pct,
    100 * avg((comp_median IS NULL)::INT) AS comp_median_missing_long_pct,
    100 * count(DISTINCT stay_date) FILTER (days = 8) / rows_wide AS full_dba0_7_label_coverage_pct,
    avg(gross_bookings) FILTER (lead_time = 0) AS avg_target_bookings_dba0
FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id, stay_date) AS days FROM interval_long_panel)
LEFT JOIN quoted USING (hotel_id)
GROUP BY hotel_id
