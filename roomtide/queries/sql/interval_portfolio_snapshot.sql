SELECT (SELECT count(*) FROM active_hotels) AS hotels_in_scope,
    count(*) AS hotels_with_rows,
    coalesce(sum(rows_long), 0)::BIGINT AS rows_long,
    coalesce(sum(rows_wide), 0)::BIGINT AS rows_wide,
    coalesce(sum(rows_features), 0)::BIGINT AS rows_features,
    avg(own_price_missing_long_pct) AS own_price_missing_long_pct_avg,
    avg(comp_median_missing_long_pct) AS comp_median_missing_long_pct_avg
FROM interval_panel_job
