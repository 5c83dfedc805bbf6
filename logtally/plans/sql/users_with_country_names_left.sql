-- Every member with the matching country row, if any.
SELECT m.id, m.name, m.country, c.con_country, c.con_name
FROM member_accounts m LEFT JOIN country_names c ON m.country = c.con_country
