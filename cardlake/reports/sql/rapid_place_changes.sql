-- uses: typed_lake
WITH sightings AS (
    SELECT DISTINCT user_id, card_id, event_ts, upper(trim(merchant_state, ' ')) AS state_code
    FROM typed_lake
    WHERE user_id <> '' AND card_id <> '' AND state_code <> ''
)
SELECT here.*, other.state_code AS other_state, other.event_ts AS other_ts
FROM sightings here JOIN sightings other USING (user_id, card_id)
WHERE other.state_code <> here.state_code
  AND other.event_ts BETWEEN here.event_ts - INTERVAL 60 MINUTE AND here.event_ts
QUALIFY row_number() OVER (
    PARTITION BY user_id, card_id, here.event_ts, here.state_code
    ORDER BY other.event_ts DESC, other.state_code
) = 1
