SELECT hotel_id, stay_date, lead_time, stay_date - lead_time AS decision_date,
    created_at::DATE AS observed_date, price AS own_price
FROM (SELECT *, unnest(range(8))::INT AS lead_time FROM rate_amounts)
WHERE hotel_id IS NOT NULL AND stay_date BETWEEN '2025-07-01' AND '2026-02-28'
    AND created_at >= '2025-04-02' AND isfinite(price) AND price > 0
    AND observed_date <= decision_date
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, stay_date, lead_time ORDER BY observed_date DESC, price
) = 1
