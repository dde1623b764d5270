-- Questions that no standing report answers, over the view `complaints`. Copy this script and
-- change it to ask your own.

-- Who tells their story, and at what length?
-- report: narratives_by_channel
SELECT submitted_via,
       count(*) AS complaints,
       sum(has_narrative) AS narratives,
       sum(narrative_word_count) / nullif(sum(has_narrative), 0) AS words_per_narrative
FROM complaints
GROUP BY submitted_via
ORDER BY complaints DESC, submitted_via NULLS FIRST;

-- Which responses do consumers dispute?
-- report: disputes_by_response
SELECT company_response,
       count(*) AS answers,
       count(*) FILTER (WHERE consumer_disputed = 'Yes') / count(*) AS dispute_rate
FROM complaints
WHERE consumer_disputed IN ('Yes', 'No')
GROUP BY company_response
ORDER BY answers DESC, company_response NULLS FIRST;

CREATE TEMPORARY VIEW monthly_channels AS
SELECT year_month,
       submitted_via,
       count(*) AS received,
       count(*) FILTER (WHERE response_days > 7) AS waited_over_a_week,
       count(*) FILTER (WHERE response_days IS NULL) AS never_forwarded
FROM complaints
GROUP BY year_month, submitted_via;

-- How is the mix of intake channels shifting?
-- report: channel_mix
SELECT year_month,
       submitted_via,
       received,
       received / sum(received) OVER (PARTITION BY year_month) AS share_of_month
FROM monthly_channels
ORDER BY year_month, received DESC, submitted_via NULLS FIRST;

-- In which months did forwarding fall behind?
-- report: slow_routing
SELECT year_month,
       sum(received) AS received,
       sum(waited_over_a_week) AS waited_over_a_week,
       sum(never_forwarded) AS never_forwarded
FROM monthly_channels
GROUP BY year_month
ORDER BY year_month;
