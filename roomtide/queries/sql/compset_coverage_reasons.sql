SELECT hotel_id, coverage_reason, count(*) AS competitors
FROM compset_coverage_by_competitor
GROUP BY ALL
