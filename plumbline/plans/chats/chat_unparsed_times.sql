SELECT ts_text, count(*) AS n_dropped FROM ${timed_contacts} WHERE ts IS NULL GROUP BY ts_text
