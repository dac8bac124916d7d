-- The users table after the registration requests.
WITH r AS (
  SELECT seq, email, password_hash FROM auth_requests
  WHERE route = '/register' AND email IS NOT NULL AND email <> '' AND password_hash IS NOT NULL AND password_hash <> ''
), f AS (
  SELECT * FROM r WHERE seq = (SELECT min(seq) FROM r r2 WHERE r2.email = r.email)
    AND email NOT IN (SELECT email FROM users)
)
SELECT id, email, password_hash FROM users
UNION ALL
SELECT (SELECT max(id) FROM users) + row_number() OVER (ORDER BY seq), email, password_hash FROM f
