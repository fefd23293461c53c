-- uses: group_years
WITH years AS (
    SELECT *, incclaims::DOUBLE / earnedprem::DOUBLE AS yearly_ratio,
           (sum(incclaims) OVER own)::DOUBLE / (sum(earnedprem) OVER own)::DOUBLE AS own_ratio,
           (sum(incclaims) OVER line)::DOUBLE / (sum(earnedprem) OVER line)::DOUBLE AS line_ratio
    FROM group_years
    WHERE earnedprem > 0
    WINDOW own AS (PARTITION BY grpnum, lob), line AS (PARTITION BY lob)
), insured AS (
    SELECT grpnum, lob, own_ratio, line_ratio, sum(earnedprem)::DECIMAL(28, 2) AS premium, count(*) AS year_count,
           sum(earnedprem * (yearly_ratio - own_ratio) ** 2) AS squares
    FROM years
    GROUP BY ALL
), lines AS (
    SELECT lob, count(*) AS group_count, sum(squares) / nullif(sum(year_count) - count(*), 0) AS s,
           (sum(premium * (own_ratio - line_ratio) ** 2) - (count(*) - 1) * s)
               / (sum(premium) - sum(premium ** 2) / sum(premium)) AS a
    FROM insured
    GROUP BY lob
)
SELECT grpnum, lob, premium AS earnedprem, own_ratio, line_ratio,
       if(group_count > 1 AND a > 0, premium / (premium + s / a), 0) AS credibility,
       line_ratio + credibility * (own_ratio - line_ratio) AS blended_ratio
FROM insured JOIN lines USING (lob)
