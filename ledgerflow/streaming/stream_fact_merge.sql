SELECT * EXCLUDE (event_month) FROM all_facts ANTI JOIN latest_fact_records USING (fact, id)
UNION ALL
SELECT * EXCLUDE (event_month) FROM latest_fact_records
