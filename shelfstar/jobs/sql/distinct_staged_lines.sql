SELECT DISTINCT * FROM survey_raw
