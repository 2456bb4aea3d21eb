SELECT 'report' AS job, 'questions.json' AS output_name,
       (SELECT count(*) FROM clean_measurements) + (SELECT count(*) FROM clean_instrument_log)
           AS n_clean_rows,
       6 AS n_entries
UNION ALL
SELECT 'forecast', 'predictions_task_2.json', (SELECT count(*) FROM complete_measurements),
       (SELECT count(*) FROM latest_requests WHERE kind = 'forecast')
UNION ALL
SELECT 'faults', 'predictions_task_3.json', (SELECT count(*) FROM first_statuses),
       (SELECT count(*) FROM latest_requests WHERE kind = 'fault')
