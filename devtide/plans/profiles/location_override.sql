-- Every profile with the placeholder location.
SELECT line_no, id, login, company, 'Danma' AS location FROM dev_profiles
