-- anonymous_lines_identified: DuckDB reference over the stored tables.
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
),
-- Payload text without '<' and '>'; single-quoted JSON is read as double-quoted.
raw AS (
  SELECT *, replace(replace(response_info_data, '<', ''), '>', '') AS d FROM log
),
doc AS (
  SELECT *, CASE WHEN json_valid(d) AND json_type(d) = 'OBJECT' THEN d
                 WHEN json_valid(replace(d, '''', '"')) AND json_type(replace(d, '''', '"')) = 'OBJECT'
                 THEN replace(d, '''', '"') END AS j
  FROM raw
),
ev AS (
  SELECT *, json_extract_string(j, '$.user_id') AS user_id,
         CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract_string(j, '$.items[*]') END AS items,
         json_extract_string(j, '$.product_id') AS product_id,
         json_extract_string(j, '$.checked') AS checked,
         json_extract_string(j, '$.quantity') AS quantity
  FROM doc
),
placed AS (
  SELECT line_id, user_id, remote_ip, access_time FROM ev WHERE access_time IS NOT NULL AND remote_ip IS NOT NULL
),
lost AS (SELECT * FROM placed WHERE user_id IS NULL OR user_id = ''),
-- Nearest first; of two equally near the earlier, and within one second the largest line.
found AS (
  SELECT a.line_id, arg_min(n.user_id, (abs(n.access_time - a.access_time), n.access_time, -n.line_id)) AS user_id,
         min(abs(n.access_time - a.access_time)) AS seconds_apart
  FROM lost a JOIN placed n ON n.remote_ip = a.remote_ip AND n.user_id <> '' AND abs(n.access_time - a.access_time) < 1800
  GROUP BY a.line_id
)
SELECT a.line_id, f.user_id, f.seconds_apart FROM lost a LEFT JOIN found f ON f.line_id = a.line_id
