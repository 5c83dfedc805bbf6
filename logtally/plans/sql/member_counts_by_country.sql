-- Members per stored country code, with the listed name.
SELECT m.country, c.con_name, m.members
FROM (SELECT country, count(*) AS members FROM member_accounts GROUP BY country) m
LEFT JOIN country_names c ON m.country = c.con_country
