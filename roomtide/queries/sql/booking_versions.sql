SELECT *, booked_at::DATE AS decision_date,
    (stay_date - booked_at::DATE)::INT AS lead_time,
    coalesce(isfinite(price) AND price > 0, false) AS is_paid,
    coalesce(canceled_at IS NULL AND status_code NOT IN ('Canceled', 'NoShow'), false) AS is_live
FROM reservations
WHERE hotel_id IS NOT NULL AND stay_date IS NOT NULL AND booked_at IS NOT NULL
