-- until_end_marker: DuckDB reference over the stored tables.
WITH
-- First end-marker offset per topic partition.
stops AS (
  SELECT topic, partition, min("offset") AS stop FROM topic_records
  WHERE lower(try(decode(key))) = 'end' GROUP BY topic, partition
)
SELECT r.topic, r.partition, r."offset", try(decode(r.key)) AS key, try(decode(r.value)) AS value
FROM topic_records r LEFT JOIN stops s ON r.topic = s.topic AND r.partition = s.partition
WHERE s.stop IS NULL OR r."offset" < s.stop
