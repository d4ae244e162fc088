SELECT hotel_id, competitor_id, stay_date, lead_time, stay_date - lead_time AS decision_date,
    max(observed_date) AS observed_date,
    arg_max(comp_price_obs, observed_date) AS comp_price_raw
FROM (SELECT *, unnest(range(8))::INT AS lead_time FROM stream_competitor_daily_low)
JOIN competitor_map USING (competitor_id)
WHERE observed_date <= stay_date - lead_time
GROUP BY ALL
