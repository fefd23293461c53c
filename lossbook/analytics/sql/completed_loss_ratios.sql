WITH loads AS (
    SELECT *, date_diff('day', loadts::DATE, date_trunc('quarter', loadts) + INTERVAL 3 MONTH) AS days_left FROM experience
), cut AS (
    SELECT max(loadts) AS latest, arg_max(days_left, loadts) AS cut_days_left FROM loads
), postings AS (
    SELECT lob, date_trunc('quarter', incurreddate)::DATE AS incurred_quarter,
           greatest(date_diff('quarter', incurred_quarter, loadts) + (days_left < cut_days_left)::INT, 0) AS lag,
           greatest(date_diff('quarter', incurred_quarter, latest), 0) AS last_lag,
           coalesce(earnedprem, 0) AS premium, coalesce(incclaims, 0) AS claims
    FROM loads, cut
    WHERE lob IS NOT NULL AND incurreddate IS NOT NULL
), steps AS (
    SELECT lob, step, sum(claims) FILTER (lag <= step) AS claims_after, sum(claims) FILTER (lag < step) AS claims_before,
           sum(premium) FILTER (lag <= step) AS premium_after, sum(premium) FILTER (lag < step) AS premium_before
    FROM (SELECT *, unnest(range(1, last_lag + 1)) AS step FROM postings)
    GROUP BY lob, step
), quarters AS (
    SELECT own.lob, incurred_quarter, earnedprem, incclaims,
           product(if(claims_before > 0 AND claims_after > 0, claims_after / claims_before, 1)) AS claims_growth,
           product(if(premium_before > 0 AND premium_after > 0, premium_after / premium_before, 1)) AS premium_growth
    FROM (
        SELECT lob, incurred_quarter, last_lag,
               sum(premium)::DECIMAL(28, 2) AS earnedprem, sum(claims)::DECIMAL(28, 2) AS incclaims
        FROM postings
        GROUP BY ALL
    ) AS own
    LEFT JOIN steps ON steps.lob = own.lob AND step > last_lag
    GROUP BY ALL
)
SELECT lob, incurred_quarter, earnedprem, incclaims, incclaims::DOUBLE / nullif(earnedprem, 0)::DOUBLE AS loss_ratio,
       claims_growth AS development_factor, incclaims * (claims_growth - 1) AS outstanding_claims,
       loss_ratio * claims_growth / premium_growth AS completed_ratio
FROM quarters
