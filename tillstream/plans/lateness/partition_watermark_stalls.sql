WITH deliveries AS (
    SELECT partition_id, {ten_seconds: arrival_ms} AS delivered, max(event_time) AS peak
    FROM valid_messages
    GROUP BY ALL
), standing AS (
    SELECT tick_start, partition_id, max(peak) - 5000 AS own_watermark, max(delivered) < tick_start AS idle
    FROM (SELECT DISTINCT delivered AS tick_start FROM deliveries) JOIN deliveries ON delivered <= tick_start
    GROUP BY tick_start, partition_id
)
SELECT tick_start, min(own_watermark) AS watermark,
       first(partition_id ORDER BY own_watermark, partition_id) AS slowest_partition,
       max(own_watermark) - min(own_watermark) AS spread_ms, count(*) FILTER (idle) AS idle_partitions
FROM standing
GROUP BY tick_start
