-- search_outcomes: DuckDB reference over the stored tables.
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
searches AS (
  SELECT line_id, user_id, access_time, list_distinct(coalesce(items, [])) AS products
  FROM ev WHERE feed = 'search' AND user_id IS NOT NULL AND access_time IS NOT NULL
),
actions AS (
  SELECT 'view' AS kind, line_id AS action, user_id, access_time, unnest(items) AS product_id
  FROM ev WHERE feed = 'shop' AND log_level = 'INFO' AND message = 'OK'
  UNION ALL
  SELECT 'cart', line_id, user_id, access_time, unnest(items)
  FROM ev WHERE feed = 'shop' AND request_path = '/product/car/checked_car_items.action'
  UNION ALL
  SELECT 'cart', line_id, user_id, access_time, product_id
  FROM ev WHERE feed = 'shop' AND request_path = '/product/car/add_to_car.action'
),
offers AS (SELECT line_id, user_id, access_time, unnest(products) AS product_id FROM searches),
-- Each action with the latest search that lists its product.
credited AS (
  SELECT a.kind, a.product_id, arg_max(o.line_id, (o.access_time, o.line_id)) AS line_id
  FROM actions a JOIN offers o ON a.user_id = o.user_id AND a.product_id = o.product_id AND o.access_time <= a.access_time
  GROUP BY a.kind, a.product_id, a.user_id, a.access_time
),
counts AS (
  SELECT line_id, count(DISTINCT product_id) FILTER (kind = 'view') AS viewed,
         count(DISTINCT product_id) FILTER (kind = 'cart') AS carted
  FROM credited GROUP BY line_id
)
SELECT s.line_id, s.user_id, len(s.products) AS listed, coalesce(c.viewed, 0) AS viewed, coalesce(c.carted, 0) AS carted
FROM searches s LEFT JOIN counts c ON s.line_id = c.line_id
