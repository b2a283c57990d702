-- Starting-blocklist hits per parsed ingest event.
WITH latest AS (
  SELECT block_type, block_value, arg_max(is_active, (updated_at, entry_id)) AS active
  FROM blocklist_seed WHERE block_type IN ('user_id', 'card_fingerprint') GROUP BY 1, 2
), act AS (SELECT block_type, block_value FROM latest WHERE active AND block_value IS NOT NULL AND block_value <> ''),
ev AS (
  SELECT request_id, NULLIF(json_extract_string(body, '$.external_user_id'), '') AS u,
         NULLIF(json_extract_string(body, '$.card_fingerprint'), '') AS c
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), h AS (
  SELECT request_id,
         COALESCE(u IN (SELECT block_value FROM act WHERE block_type = 'user_id'), false) AS user_hit,
         COALESCE(c IN (SELECT block_value FROM act WHERE block_type = 'card_fingerprint'), false) AS card_hit
  FROM ev
)
SELECT request_id, user_hit, card_hit,
       list_filter(['blocklisted_user', 'blocklisted_card'], lambda x, i: (i = 1 AND user_hit) OR (i = 2 AND card_hit)) AS reasons
FROM h
