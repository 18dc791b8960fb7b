-- Status events per source and arrival-lag band.
WITH u AS (SELECT DISTINCT * FROM order_updates),
l AS (SELECT source_system, epoch_us(ingested_at) - epoch_us(status_at) AS lag FROM u)
SELECT source_system,
       CASE WHEN lag < 0 THEN 'before effect' WHEN lag < 3600000000 THEN 'under 1 hour'
            WHEN lag < 86400000000 THEN 'under 1 day' WHEN lag < 604800000000 THEN 'under 7 days'
            ELSE '7 days or more' END AS lag_band,
       count(*)::BIGINT AS events,
       (max(lag) // 1000000)::BIGINT AS max_lag_seconds
FROM l GROUP BY 1, 2
