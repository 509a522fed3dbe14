-- visit_interest: DuckDB reference over the stored tables.
WITH
-- Visit times read strictly as 'yyyy-MM-dd HH:mm:ss' UTC.
v AS (
  SELECT user_name, items,
         CASE WHEN regexp_full_match(access_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND TRY_CAST(substr(access_time, 18, 2) AS INTEGER) < 60
              THEN CAST(epoch(try_strptime(access_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS t
  FROM visit_log
),
gaps AS (
  SELECT *, lag(t) OVER (PARTITION BY user_name ORDER BY t ASC NULLS FIRST, items ASC NULLS FIRST) AS prev_t FROM v
)
SELECT user_name, items
FROM gaps
WHERE user_name IS NOT NULL AND items IS NOT NULL AND t IS NOT NULL AND prev_t IS NOT NULL
QUALIFY rank() OVER (PARTITION BY user_name ORDER BY t - prev_t DESC) <= 2
