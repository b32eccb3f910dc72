SELECT geo_level,
    '$' || if(dec_avg < 0, '-', '') || format('{:,}', round_even(abs(dec_avg), 0)::HUGEINT) || 'M'
        AS dec_label,
    '$' || if(jan_avg < 0, '-', '') || format('{:,}', round_even(abs(jan_avg), 0)::HUGEINT) || 'M'
        AS jan_label,
    if(dec_jan_pct < 0, '-', '') || round_even(abs(dec_jan_pct * 100), 0)::HUGEINT || '%'
        AS drop_label,
    if(q4_uplift < 0, '-', '+') || printf('%.1f', abs(q4_uplift * 100)) || '%' AS uplift_label,
    coalesce(peak.month_name, '—') AS peak_label,
    coalesce(trough.month_name, '—') AS trough_label
FROM {{dashboard_report}}
LEFT JOIN {{calendar_months}} AS peak ON peak.month = peak_month
LEFT JOIN {{calendar_months}} AS trough ON trough.month = trough_month
