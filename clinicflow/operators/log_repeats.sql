-- Raw log lines read more than once.
SELECT clock, pod_uid, container, value, count(*) AS copies FROM log_lines
GROUP BY clock, pod_uid, container, value HAVING count(*) >= 2
