SELECT agency, outcome, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY agency) AS share,
    min(date) AS first_date, max(date) AS last_date
FROM ${judged_lines}
GROUP BY agency, outcome
