-- access_log: DuckDB reference over the stored tables.
WITH
-- Raw lines of both feeds.
lines AS (
  SELECT 'search' AS feed, line_id, arrived_at, value FROM search_lines
  UNION ALL
  SELECT 'shop' AS feed, line_id, arrived_at, value FROM shop_lines
),
-- Header pieces split at every ' - '; a missing piece is NULL.
split AS (
  SELECT *, string_split(value, ' - ') AS p FROM lines
),
head AS (
  SELECT feed, line_id, arrived_at, value, len(p) AS pieces,
         CASE WHEN regexp_full_match(p[1], '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}\]')
               AND TRY_CAST(substr(p[1], 19, 2) AS INTEGER) < 60
              THEN CAST(epoch(try_strptime(substr(p[1], 2, 19), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
         END AS access_time,
         p[2] AS log_level, p[3] AS remote_ip, p[4] AS request_info, p[5] AS message, p[6] AS response_info
  FROM split
),
parts AS (
  SELECT *, string_split(replace(request_info, '`', ''), ' ~ ') AS rq,
            string_split(replace(response_info, '`', ''), ' ~ ') AS rs
  FROM head
),
log AS (
  SELECT feed, line_id, arrived_at, value, pieces, access_time, log_level, remote_ip, request_info, message,
         response_info,
         rq[1] AS request_method, rq[2] AS request_path, rq[3] AS request_http_version, rq[4] AS request_referrer,
         rs[1] AS response_info_status, rs[2] AS response_info_duration, rs[3] AS response_info_data,
         make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000) AS BIGINT) * 5000000) AS batch_start
  FROM parts
)
SELECT feed, line_id, arrived_at, access_time, log_level, remote_ip, message, request_method,
       request_path, request_http_version, request_referrer, response_info_status, response_info_duration,
       response_info_data
FROM log
