"""Reference SQL (DuckDB dialect) for name, bank and corpus jobs."""

CUSTOMER_NAME_FORMS_SQL = """
SELECT customer_id,
  CASE WHEN customer_name IS NULL THEN NULL ELSE
    array_to_string(list_transform(string_split(lower(customer_name), ' '),
                    lambda w: upper(w[1]) || w[2:]), ' ') END AS name_title,
  upper(customer_name) AS name_upper, lower(customer_name) AS name_lower,
  trim(regexp_replace(customer_name, ' +', ' ', 'g'), ' ') AS name_clean,
  split_part(trim(regexp_replace(customer_name, ' +', ' ', 'g'), ' '), ' ', 1) AS first_word
FROM customer_updates
"""

CUSTOMER_NAME_PREFIX_SQL = """
SELECT customer_id, customer_name, 'Mr ' || customer_name AS sql_name, 'Mr ' || customer_name AS py_name
FROM customer_updates
"""

BANK_AGE_PROFILE_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE age > 60) AS over60,
       100.0 * count(*) FILTER (WHERE age > 60) / count(*) AS over60_pct,
       avg(balance) AS mean_balance
FROM bank_accounts
"""

BANK_HIGH_BALANCE_SQL = """
SELECT account_id, balance + 5 AS balance_plus_5 FROM bank_accounts WHERE balance > 4000
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r| ')) AS word
      FROM documents WHERE text <> '')
GROUP BY word
"""

SPEND_FEATURES_SQL = """
SELECT shopper_id, yearly_amount_spent AS label,
       [avg_session_length, time_on_app, time_on_website, length_of_membership] AS features
FROM shopper_profiles
WHERE yearly_amount_spent IS NOT NULL AND avg_session_length IS NOT NULL AND time_on_app IS NOT NULL
  AND time_on_website IS NOT NULL AND length_of_membership IS NOT NULL
"""
