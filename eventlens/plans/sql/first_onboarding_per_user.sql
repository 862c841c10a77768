-- Each user's first onboarding, number of distinct onboarding times, first onboarding in April 2023.
SELECT user_id, min(occurred_at) AS first_onboarded_at, count(DISTINCT occurred_at)::BIGINT AS onboardings,
       min(occurred_at) FILTER (WHERE epoch_us(occurred_at) >= epoch_us(TIMESTAMP '2023-04-01')
                                  AND epoch_us(occurred_at) < epoch_us(TIMESTAMP '2023-05-01')) AS first_in_april_2023
FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
