-- token_explode: DuckDB reference over the stored tables.
WITH
-- Comma-separated tokens, kept exactly.
tok_a AS (SELECT type, unnest(string_split(value, ',')) AS u FROM token_lists_a WHERE value IS NOT NULL),
tok_b AS (SELECT type, unnest(string_split(value, ',')) AS u FROM token_lists_b WHERE value IS NOT NULL)
SELECT type, u FROM tok_a
