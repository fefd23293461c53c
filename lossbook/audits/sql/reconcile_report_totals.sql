-- uses: request_postings, group_roster
WITH through_listings AS (
    SELECT set_id, sum(earnedprem) AS reported, sum(if(roster.grpuid IS NULL, 0, earnedprem)) AS on_roster
    FROM request_postings LEFT JOIN (SELECT DISTINCT set_id, grpuid FROM group_roster) AS roster USING (set_id, grpuid)
    WHERE lob IS NOT NULL AND lobdesc IS NOT NULL
    GROUP BY set_id
), each_once AS (
    SELECT set_id, coalesce(sum(earnedprem), 0) AS counted_once
    FROM (SELECT DISTINCT set_id, grpnum, expyr FROM request_postings) JOIN experience USING (grpnum, expyr)
    WHERE lob IS NOT NULL AND lobdesc IS NOT NULL
    GROUP BY set_id
)
SELECT set_id, a.reported::DECIMAL(28, 2) AS reported, a.on_roster::DECIMAL(28, 2) AS on_roster,
       (a.reported - a.on_roster)::DECIMAL(28, 2) AS off_roster, b.counted_once::DECIMAL(28, 2) AS counted_once,
       (a.reported - b.counted_once)::DECIMAL(28, 2) AS overcount
FROM through_listings AS a JOIN each_once AS b USING (set_id)
