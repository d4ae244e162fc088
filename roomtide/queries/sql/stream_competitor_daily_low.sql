SELECT hotel_id AS competitor_id, stay_date, created_at::DATE AS observed_date,
    min(price) AS comp_price_obs, count(*) AS quotes
FROM ota_rates
WHERE hotel_id IS NOT NULL AND stay_date BETWEEN '2025-07-01' AND '2026-02-28'
    AND created_at >= '2025-04-02' AND isfinite(price) AND price > 0
GROUP BY ALL
