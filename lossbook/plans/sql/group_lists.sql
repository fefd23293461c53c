-- uses: report_index
SELECT report.set_id, report_id,
       coalesce(list(struct_pack(grpsystem, grpnum, prmgrpname, grpuid := head.grpuid) ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS roster,
       count(DISTINCT head.grpuid) AS family_count
FROM report_index AS report
LEFT JOIN group_roster AS head ON head.set_id = report.set_id AND (report_id = -1 OR head.grpuid = report.grpuid)
GROUP BY report.set_id, report_id
