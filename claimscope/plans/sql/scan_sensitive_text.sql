-- Documents holding a listed term, an e-mail address, a Windows user path or a token-shaped secret.
WITH d AS (
  SELECT doc_id,
         contains(lower(text), 'password') OR contains(lower(text), 'confidential') AS has_term,
         regexp_matches(text, '(?i)\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b') AS has_email,
         regexp_matches(text, '(?i)[A-Z]:\\Users\\[^\\\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS has_user_path,
         regexp_matches(text, 'ghp_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|sk-[A-Za-z0-9]{20,}') AS has_secret
  FROM documents WHERE text IS NOT NULL)
SELECT * FROM d WHERE has_term OR has_email OR has_user_path OR has_secret
