WITH sections AS (
    SELECT input_id, section, json_extract(CASE WHEN json_valid(payload) THEN payload END, path) AS lists,
           [CASE WHEN json_type(lists, '$.' || name) = 'ARRAY' THEN json_array_length(lists, '$.' || name) END
            FOR name IN names] AS lengths
    FROM report_inputs, (VALUES
        ('experience', '$.data.experience', ['LOB', 'LOBDESC', 'EXPYR', 'EARNEDPREM', 'INCCLAIMS']),
        ('utilization', '$.data.utilization', ['LOB', 'LOBDESC', 'BENEFITDESCRIPTION', 'UTILIZATION']),
        ('roster', '$.groupData', ['GRPUID', 'PRMSYSTEM', 'PRMGRPNUM', 'PRMGRPNAME'])
    ) AS layout (section, path, names)
    WHERE json_type(lists) != 'NULL'
), usable AS (
    SELECT input_id
    FROM sections
    GROUP BY input_id
    HAVING bool_or(section = 'roster') AND count(*) > 1
       AND bool_and(list_count(lengths) = len(lengths) AND list_unique(lengths) = 1)
), elements AS (
    SELECT input_id, section, pos, name, json_extract(lists, format('$.{}[{}]', name, pos)) AS element,
           CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS text,
           CASE WHEN json_type(element) IN ('BIGINT', 'UBIGINT') THEN element ->> '$' END AS digits,
           CASE WHEN json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN element ->> '$' END AS number,
           CASE WHEN try_cast(number AS DECIMAL(18, 2)) = try_cast(number AS DECIMAL(38, 20))
                THEN try_cast(number AS DECIMAL(18, 2))
           END AS amount
    FROM (
        SELECT *, unnest(json_keys(lists)) AS name
        FROM (SELECT *, unnest(range(lengths[1]::BIGINT)) AS pos FROM sections JOIN usable USING (input_id))
    )
    WHERE regexp_full_match(name, '[A-Z]+')
)
SELECT input_id, section, pos::INT AS pos,
       max(text) FILTER (name = 'LOB' AND section != 'roster') AS lob,
       max(text) FILTER (name = 'LOBDESC' AND section != 'roster') AS lobdesc,
       max(try_cast(digits AS INT)) FILTER (name = 'EXPYR' AND section = 'experience') AS expyr,
       max(amount) FILTER (name = 'EARNEDPREM' AND section = 'experience') AS earnedprem,
       max(amount) FILTER (name = 'INCCLAIMS' AND section = 'experience') AS incclaims,
       max(text) FILTER (name = 'BENEFITDESCRIPTION' AND section = 'utilization') AS benefitdescription,
       max(try_cast(digits AS BIGINT)) FILTER (name = 'UTILIZATION' AND section = 'utilization') AS utilization,
       max(try_cast(digits AS BIGINT)) FILTER (name = 'GRPUID' AND section = 'roster') AS grpuid,
       max(text) FILTER (name = 'PRMSYSTEM' AND section = 'roster') AS prmsystem,
       max(text) FILTER (name = 'PRMGRPNUM' AND section = 'roster') AS prmgrpnum,
       max(text) FILTER (name = 'PRMGRPNAME' AND section = 'roster') AS prmgrpname
FROM elements
GROUP BY ALL
