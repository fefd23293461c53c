SELECT set_id, len(numbers)::INT AS number_count,
       CASE WHEN len(numbers) <= 4 THEN coalesce(array_to_string(numbers, ', '), '')
            ELSE array_to_string(numbers[1:3], ', ') || ',..., ' || numbers[-1]
       END AS report_key
FROM (SELECT set_id, [n FOR n IN grpnums IF n IS NOT NULL] AS numbers FROM report_requests WHERE grpnums IS NOT NULL)
