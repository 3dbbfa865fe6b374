SELECT log_id, customer_id, session_id, ts, date_form FROM ${timed_contacts} WHERE ts IS NOT NULL
