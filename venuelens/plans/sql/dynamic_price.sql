-- Rule-based dynamic price for each pricing request, with its four factors.
WITH r AS (
  SELECT request_id, pricing.base_price AS base, pricing.current_demand AS demand, pricing.time_of_day AS hour,
         pricing.day_of_week AS dow, pricing.special_events AS events
  FROM api_requests WHERE route = '/engagement/pricing/dynamic' AND pricing IS NOT NULL
), f AS (
  SELECT request_id, base,
         CASE WHEN demand IS NULL THEN NULL ELSE least(demand / 50.0, 2.0) END AS demand_factor,
         CASE WHEN hour BETWEEN 17 AND 21 THEN 1.2 ELSE 1.0 END AS time_factor,
         CASE WHEN dow >= 5 THEN 1.1 ELSE 1.0 END AS weekend_factor,
         CASE WHEN coalesce(len(events), 0) > 0 THEN 1.2 ELSE 1.0 END AS event_factor
  FROM r
)
SELECT request_id, demand_factor, time_factor, weekend_factor, event_factor,
       round_even(2.0 * (base * demand_factor * time_factor * weekend_factor * event_factor), 0) / 2.0 - 0.01 AS price
FROM f
