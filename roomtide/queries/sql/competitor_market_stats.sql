WITH ranked AS (
    SELECT hotel_id, stay_date, decision_date, comp_price,
        count(*) OVER market AS n,
        row_number() OVER (market ORDER BY comp_price) AS place
    FROM competitor_map JOIN competitor_price_interval USING (competitor_id)
    WINDOW market AS (PARTITION BY hotel_id, stay_date, decision_date)
)
SELECT hotel_id, stay_date, decision_date,
    count(*)::INT AS comp_count_available,
    median(comp_price) AS comp_median,
    avg(comp_price) FILTER (place > n // 5 AND place <= n - n // 5) AS comp_trimmed_mean_20
FROM ranked
GROUP BY ALL
