-- cart_contents: DuckDB reference over the stored tables.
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
once AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY line_id) AS delivery
  FROM ev
  WHERE feed = 'shop' AND log_level = 'INFO' AND message = 'OK' AND user_id IS NOT NULL AND access_time IS NOT NULL
),
adds AS (
  SELECT user_id, product_id, access_time, line_id, CAST(quantity AS BIGINT) AS pieces
  FROM once
  WHERE delivery = 1 AND request_path = '/product/car/add_to_car.action' AND product_id IS NOT NULL
    AND regexp_full_match(quantity, '[0-9]{1,9}') AND TRY_CAST(quantity AS BIGINT) > 0
),
removals AS (
  SELECT user_id, unnest(items) AS product_id, access_time, line_id
  FROM once WHERE delivery = 1 AND request_path = '/product/car/remove_car_items.action'
),
ticks AS (
  SELECT user_id, unnest(items) AS product_id, access_time, line_id, checked = 'true' AS ticked
  FROM once
  WHERE delivery = 1 AND request_path = '/product/car/checked_car_items.action' AND checked IN ('true', 'false')
),
-- Adds that no removal follows.
kept AS (
  SELECT * FROM adds a
  WHERE NOT EXISTS (SELECT 1 FROM removals r WHERE r.user_id = a.user_id AND r.product_id = a.product_id
                    AND (r.access_time > a.access_time OR r.access_time = a.access_time AND r.line_id > a.line_id))
),
carts AS (
  SELECT user_id, product_id, CAST(sum(pieces) AS BIGINT) AS quantity, max(access_time) AS last_added,
         min((access_time, line_id)) AS entered
  FROM kept GROUP BY user_id, product_id
),
last_ticks AS (
  SELECT c.user_id, c.product_id, arg_max(t.ticked, (t.access_time, t.line_id)) AS checked
  FROM carts c JOIN ticks t ON t.user_id = c.user_id AND t.product_id = c.product_id AND (t.access_time, t.line_id) > c.entered
  GROUP BY c.user_id, c.product_id
)
SELECT c.user_id, c.product_id, c.quantity, t.checked, c.last_added
FROM carts c LEFT JOIN last_ticks t ON t.user_id = c.user_id AND t.product_id = c.product_id
