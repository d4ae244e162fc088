SELECT hotel_id AS competitor_id, stay_date, decision_date,
    avg(price) AS comp_price, count(*) AS live_quotes
FROM (SELECT *, stay_date - unnest(range(8))::INT AS decision_date FROM ota_rates)
WHERE hotel_id IS NOT NULL AND created_at >= '2025-07-01' AND isfinite(price) AND price > 0
    AND decision_date BETWEEN created_at::DATE AND coalesce(updated_at::DATE, stay_date)
GROUP BY ALL
