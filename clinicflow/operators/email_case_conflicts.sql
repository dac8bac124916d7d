-- User emails that collide ignoring case and surrounding spaces.
SELECT lower(trim(email, ' 	
' || chr(11) || chr(12))) AS email_key, count(*) AS users, count(DISTINCT email) AS variants
FROM users GROUP BY 1 HAVING count(*) >= 2
