SELECT * FROM ${monthly_active_users}
