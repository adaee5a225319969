SELECT make_timestamp(epoch_us(max(generated_at))) AS generated_at, max(summary) AS summary
FROM exec_summary WHERE generated_at = (SELECT max(generated_at) FROM exec_summary)
