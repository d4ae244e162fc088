SELECT hotel_id, kind, lead_time,
    count(*) FILTER (observed_date = decision_date) AS fresh_rows,
    count(*) FILTER (observed_date < decision_date) AS carried_rows,
    count(*) FILTER (source_stay_date < stay_date) AS borrowed_rows,
    count(*) FILTER (f.price IS NULL) AS missing_rows,
    avg(decision_date - observed_date) AS mean_age_days,
    (max(stay_date - source_stay_date) FILTER (source_stay_date < stay_date))::INT AS max_borrow_days
FROM price_series_days
JOIN price_forward_fill f USING (hotel_id, kind, series_id, stay_date, lead_time)
GROUP BY ALL
