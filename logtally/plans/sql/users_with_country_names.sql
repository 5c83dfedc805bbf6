-- Members whose country code is listed, with the country name.
SELECT m.id, m.name, c.con_name FROM member_accounts m JOIN country_names c ON m.country = c.con_country
