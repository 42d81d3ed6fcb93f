-- One row per outcome of each group's first offer in each of the three markets.
-- uses: snapshots
WITH offer_group AS (
    SELECT payload_id, unnest(offer_groups) AS offers, generate_subscripts(offer_groups, 1) - 1 AS group_pos
    FROM snapshots
), market AS (
    SELECT *, offers.json_extract('$[*]').list_filter(lambda o: (o ->> 'label') = odd_type).list_first()
                    .json_extract('$.outcomes[*]') AS sent
    FROM (SELECT *, unnest(['Spread', 'Moneyline', 'Total']) AS odd_type FROM offer_group)
), outcome AS (
    SELECT payload_id, group_pos, odd_type, offers ->> '$[0].eventId' AS event_text,
           unnest(sent) AS o, generate_subscripts(sent, 1) - 1 AS outcome_pos
    FROM market
)
SELECT payload_id, group_pos::INT AS group_pos, odd_type, outcome_pos::INT AS outcome_pos,
       TRY_CAST(regexp_extract(event_text, '^[+-]?\d+$') AS BIGINT) AS event_id,
       o ->> 'label' AS label,
       o ->> 'oddsAmerican' AS price_text,
       TRY_CAST(regexp_extract(o ->> 'oddsAmerican', '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS price,
       CASE WHEN odd_type <> 'Moneyline'
            THEN TRY_CAST(regexp_extract(o ->> 'line', '^[+-]?\d+(\.\d+)?$') AS DOUBLE) END AS line
FROM outcome
WINDOW offer AS (PARTITION BY payload_id, group_pos, odd_type)
QUALIFY count(o ->> 'oddsAmerican') OVER offer > 0 AND count(o ->> 'label') OVER offer > 0
    AND (odd_type = 'Moneyline' OR count(o ->> 'line') OVER offer > 0)
