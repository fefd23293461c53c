-- uses: resolve_families, primary_records
SELECT set_id,
       row_number() OVER (PARTITION BY set_id ORDER BY grpuid, grpsystem, grpnum, clean_name NULLS LAST)::INT AS pos,
       grpuid, grpsystem, grpnum, clean_name AS prmgrpname
FROM resolve_families JOIN primary_records USING (grpuid)
WHERE via_current_system
