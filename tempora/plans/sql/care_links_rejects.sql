-- care_links_rejects
WITH r AS (
  SELECT *, CASE WHEN doctor_uin IS NULL THEN 'null_doctor'
                 WHEN patient_uin IS NULL THEN 'null_patient'
                 WHEN length(name) > 10 THEN 'name_too_long' END AS reason
  FROM care_links
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
SELECT seq, doctor_uin, patient_uin, name, reason, CAST(length(name) AS INTEGER) AS name_length
FROM r WHERE reason IS NOT NULL
