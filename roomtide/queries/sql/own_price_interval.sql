SELECT hotel_id, stay_date, decision_date, min(price) AS own_price, count(*) AS live_rates
FROM (SELECT *, stay_date - unnest(range(8))::INT AS decision_date FROM rate_amounts)
WHERE hotel_id IS NOT NULL AND created_at >= '2025-07-01' AND isfinite(price) AND price > 0
    AND decision_date BETWEEN created_at::DATE AND coalesce(updated_at::DATE, stay_date)
GROUP BY ALL
