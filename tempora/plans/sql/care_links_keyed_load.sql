-- care_links_keyed_load
WITH r AS (
  SELECT *, CASE WHEN doctor_uin IS NULL THEN 'null_doctor'
                 WHEN patient_uin IS NULL THEN 'null_patient'
                 WHEN length(name) > 10 THEN 'name_too_long' END AS reason
  FROM care_links
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
SELECT doctor_uin, patient_uin, name FROM r WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY doctor_uin, patient_uin ORDER BY seq DESC) = 1
