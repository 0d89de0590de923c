-- care_link_versions
WITH v AS (
  SELECT * FROM care_links WHERE doctor_uin IS NOT NULL AND patient_uin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doctor_uin, patient_uin, updated_at ORDER BY seq DESC) = 1
)
SELECT doctor_uin, patient_uin, name, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY doctor_uin, patient_uin ORDER BY updated_at) AS valid_to, seq
FROM v
