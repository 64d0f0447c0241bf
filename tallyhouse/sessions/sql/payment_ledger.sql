SELECT sessionid, amount AS gross_amount, if(NOT refunded, amount, 0) AS net_amount
FROM session_transaction
