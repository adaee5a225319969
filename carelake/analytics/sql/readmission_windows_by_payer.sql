SELECT payer_name, window_days, count(*) AS discharges,
    count(*) FILTER (gap_days BETWEEN 0 AND window_days) AS readmissions,
    readmissions / discharges AS readmission_rate,
    coalesce(sum(next_claim::DECIMAL(18, 6)) FILTER (gap_days BETWEEN 0 AND window_days), 0)::DOUBLE AS return_cost
FROM (SELECT *, unnest([7, 30, 60, 90]) AS window_days FROM consecutive_stays)
LEFT JOIN silver_payers USING (payer_id)
GROUP BY 1, 2
