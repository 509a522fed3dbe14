-- search_interest_by_session: DuckDB reference over the stored tables.
WITH
-- Raw lines of one feed.
lines AS (SELECT 'search' AS feed, line_id, arrived_at, value FROM search_lines),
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
-- Pause since the same user's previous search, per scope and user.
gaps AS (
  SELECT line_id, user_id, items, access_time,
         lag(access_time) OVER (PARTITION BY user_id ORDER BY access_time ASC NULLS FIRST, line_id) AS before_time
  FROM ev
),
-- Number each user's sessions; rows without a time are session 0.
numbered AS (
  SELECT *, access_time - before_time AS gap,
         count(*) FILTER (access_time IS NOT NULL AND (before_time IS NULL OR access_time - before_time >= 1800))
           OVER (PARTITION BY user_id ORDER BY access_time ASC NULLS FIRST, line_id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
),
sessions AS (
  SELECT min(access_time) OVER (PARTITION BY user_id, session) AS session_start, user_id, items, session,
         CASE WHEN gap < 1800 THEN gap END AS browsing_time
  FROM numbered
)
SELECT session_start, user_id, items, browsing_time
FROM sessions
QUALIFY rank() OVER (PARTITION BY user_id, session ORDER BY browsing_time DESC NULLS LAST) <= 2
