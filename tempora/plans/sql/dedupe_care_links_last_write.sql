-- dedupe_care_links_last_write
SELECT * FROM care_links
QUALIFY row_number() OVER (PARTITION BY doctor_uin, patient_uin ORDER BY seq DESC) = 1
