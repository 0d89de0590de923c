-- care_links_as_of
SELECT * FROM care_links
WHERE doctor_uin IS NOT NULL AND patient_uin IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-03-06 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY doctor_uin, patient_uin ORDER BY updated_at DESC, seq DESC) = 1
