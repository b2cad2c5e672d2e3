-- Emails (trimmed, lower-cased) held by two or more accounts.
SELECT lower(trim(email)) AS email_key, COUNT(*) AS accounts, list_sort(list(id)) AS ids,
       list_sort(list_distinct(list(user_type))) AS roles
FROM accounts GROUP BY 1 HAVING COUNT(*) >= 2
