-- Completed and pooled claims per family, line and year, in the columns of group_years.
WITH valued AS (
    SELECT *, date_trunc('quarter', incurreddate) AS quarter, greatest(date_diff('quarter', quarter, loadts), 0) AS lag,
           greatest(date_diff('quarter', quarter, max(loadts) OVER ()), 0) AS last_lag
    FROM experience
    WHERE lob IS NOT NULL AND incurreddate IS NOT NULL AND loadts < TIMESTAMP '2025-07-01'
), steps AS (
    SELECT lob, step, sum(incclaims) FILTER (lag <= step) AS after, sum(incclaims) FILTER (lag < step) AS before
    FROM (SELECT *, unnest(range(1, last_lag + 1)) AS step FROM valued)
    GROUP BY lob, step
), factors AS (
    SELECT own.lob, quarter, product(if(before > 0 AND after > 0, after / before, 1)) AS factor
    FROM (SELECT DISTINCT lob, quarter, last_lag FROM valued) AS own
    LEFT JOIN steps ON steps.lob = own.lob AND step > last_lag
    GROUP BY ALL
), amounts AS (
    SELECT grpnum, lob, year(incurreddate) AS expyr, coalesce(premium, 0) AS premium,
           coalesce(claims, 0) * coalesce(factor, 1) AS claims, excess * coalesce(factor, 1) AS excess
    FROM (
        SELECT grpnum, lob, incurreddate, quarter, earnedprem AS premium, incclaims AS claims, 0 AS excess FROM valued
        UNION ALL
        SELECT grpnum, lob, incurreddate, date_trunc('quarter', incurreddate), 0, 0, greatest(sum(amount) - 10000, 0)
        FROM large_claims
        WHERE claim_id IS NOT NULL AND lob IS NOT NULL AND loadts < TIMESTAMP '2025-07-01'
        GROUP BY claim_id, grpnum, lob, incurreddate
    ) LEFT JOIN factors USING (lob, quarter)
    WHERE incurreddate BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
), pools AS (
    SELECT lob, if(sum(premium) > 0, sum(excess) / sum(premium), 0) AS rate FROM amounts GROUP BY lob
)
SELECT grpuid AS grpnum, lob, expyr, sum(premium)::DECIMAL(28, 2) AS earnedprem,
       sum(claims - excess + premium * rate) AS incclaims
FROM amounts JOIN pools USING (lob) JOIN group_control USING (grpnum)
WHERE grpuid IS NOT NULL
GROUP BY grpuid, lob, expyr
