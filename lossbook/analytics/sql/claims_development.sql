WITH postings AS (
    SELECT lob, date_trunc('quarter', incurreddate)::DATE AS incurred_quarter, coalesce(incclaims, 0) AS claims,
           greatest(date_diff('quarter', incurred_quarter, loadts), 0) AS lag
    FROM experience
    WHERE lob IS NOT NULL AND incurreddate IS NOT NULL
), grid AS (
    SELECT lob, incurred_quarter,
           unnest(range(greatest(date_diff('quarter', incurred_quarter, latest), 0) + 1)) AS lag
    FROM (SELECT DISTINCT lob, incurred_quarter, (SELECT max(loadts) FROM experience) AS latest FROM postings)
)
SELECT lob, incurred_quarter, lag::INT AS lag_quarters, new_claims,
       (sum(new_claims) OVER (PARTITION BY lob, incurred_quarter ORDER BY lag))::DECIMAL(28, 2) AS cumulative_claims,
       cumulative_claims::DOUBLE
           / nullif(sum(new_claims) OVER (PARTITION BY lob, incurred_quarter), 0)::DOUBLE AS share_of_latest
FROM (
    SELECT lob, incurred_quarter, lag, coalesce(sum(claims), 0)::DECIMAL(28, 2) AS new_claims
    FROM grid LEFT JOIN postings USING (lob, incurred_quarter, lag)
    GROUP BY ALL
)
