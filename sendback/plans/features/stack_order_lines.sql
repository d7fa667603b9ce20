SELECT * REPLACE (if(year(user_dob) > 1901, user_dob, NULL) AS user_dob)
FROM ${pooled_lines}
