SELECT sessionid, sum(amount)::BIGINT AS gross_revenue FROM session_transaction GROUP BY sessionid
