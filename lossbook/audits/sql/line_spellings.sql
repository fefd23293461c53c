WITH spellings AS (
    SELECT lob, lobdesc, count(*) FILTER (is_posting) AS experience_rows,
           count(*) FILTER (NOT is_posting) AS utilization_rows,
           coalesce(sum(earnedprem), 0)::DECIMAL(28, 2) AS earnedprem, max(loadts) AS last_loadts
    FROM (
        SELECT *, true AS is_posting FROM experience UNION ALL BY NAME SELECT *, false AS is_posting FROM utilization
    )
    WHERE lob IS NOT NULL AND lobdesc IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT DISTINCT ON (line) upper(trim(lob, ' ')) AS line, lob AS usual_lob, lobdesc AS usual_lobdesc
    FROM spellings
    ORDER BY line, experience_rows + utilization_rows DESC, lob, lobdesc
)
SELECT spellings.*, usual_lob, usual_lobdesc
FROM spellings JOIN usual ON line = upper(trim(lob, ' '))
WHERE (lob, lobdesc) != (usual_lob, usual_lobdesc)
