"""Reports on users, marketing channels and revenue, built from the three session tables.

All reports share these rules:

* Joins match only equal, non-null session ids, and duplicate rows fan out as in a SQL join.
* Payments are joined through the timestamp table, so revenue from sessions with no timestamp row is
  dropped. `revenue_reconciliation` reports the amount; `clean_sessions_table` avoids the loss.
* Channels are compared exactly, and null is treated as a distinct channel.
* A user's sessions are ordered by timestamp, session id and channel, each with nulls last.
* Gross revenue includes refunds. Net revenue counts only payments known not to be refunded.
"""
