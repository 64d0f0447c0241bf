SELECT amount IS NOT NULL AS is_paid, refunded = false AS is_unrefunded, count(*) AS transactions
FROM session_transaction
GROUP BY ALL
