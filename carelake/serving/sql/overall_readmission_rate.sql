SELECT coalesce(round_even(sum(readmissions) * 10000 / sum(inpatient_discharges), 0) / 10000, 0) AS readmission_rate
FROM gold_readmission_30d
