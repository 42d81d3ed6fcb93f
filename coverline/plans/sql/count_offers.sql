-- Events, upcoming games and offer groups per snapshot.
-- uses: snapshots, sportsbook_events
SELECT payload_id,
       coalesce(len(events), 0)::INT AS listed_events,
       (SELECT count(*) FROM sportsbook_events e WHERE e.payload_id = s.payload_id)::INT AS upcoming_events,
       coalesce(len(s.offer_groups), 0)::INT AS offer_groups,
       coalesce(len(s.offer_groups), 0) > 0 AS has_offers
FROM snapshots s
