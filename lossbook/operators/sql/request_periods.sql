-- uses: batch
SELECT set_id,
       CASE WHEN fromdate IS NOT NULL AND thrudate IS NOT NULL THEN given_from
            ELSE make_date(year(period_end) - 2, 1, 1)
       END AS fromdate,
       period_end AS thrudate,
       dated.fromdate IS NOT NULL AND dated.thrudate IS NULL AS from_overridden
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(fromdate, '\d{4}-\d\d?-\d\d?') AND fromdate NOT LIKE '0000%'
                THEN try_cast(fromdate AS DATE)
           END AS given_from,
           CASE WHEN regexp_full_match(thrudate, '\d{4}-\d\d?-\d\d?') AND thrudate NOT LIKE '0000%'
                THEN try_cast(thrudate AS DATE)
           END AS given_thru,
           CASE WHEN thrudate IS NOT NULL THEN given_thru
                WHEN month(clock) = 1 THEN make_date(year(clock) - 1, 9, 30)
                WHEN month(clock) <= 4 THEN make_date(year(clock) - 1, 12, 31)
                WHEN month(clock) <= 7 THEN make_date(year(clock), 3, 31)
                WHEN month(clock) <= 10 THEN make_date(year(clock), 6, 30)
                ELSE make_date(year(clock), 9, 30)
           END AS period_end
    FROM batch
) AS dated
WHERE (dated.fromdate IS NULL OR given_from IS NOT NULL) AND (dated.thrudate IS NULL OR given_thru IS NOT NULL)
