-- The title and period of each member group's document.
-- uses: legacy_group_reports, group_roster
SELECT members.*, coalesce(first(prmgrpname ORDER BY pos), 'Unknown Group') AS title, fromdate, thrudate
FROM (SELECT DISTINCT config_id, set_id, grpnum FROM legacy_group_reports) AS members
JOIN accepted_requests AS request ON request.config_id = members.config_id AND shown_id = members.set_id
LEFT JOIN group_roster AS roster ON roster.set_id = request.set_id AND roster.grpnum = members.grpnum
GROUP BY members.config_id, members.set_id, members.grpnum, fromdate, thrudate
