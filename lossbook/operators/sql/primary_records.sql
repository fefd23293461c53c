SELECT grpsystem, grpnum, grpuid, prmgrpname,
       regexp_replace(replace(replace(prmgrpname, '/', ' '), '''', ' '), '\([A-Za-z]{2}\)', '', 'g') AS clean_name
FROM group_control
WHERE grpnum = prmgrpnum AND grpsystem = prmsystem
